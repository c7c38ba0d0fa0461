"""Row-by-row Python reference implementations of the jobs, used to verify Spark's results."""

import hashlib
import json
import math
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import numpy as np

from lateline.functions.features import TREE_FEATURES
from lateline.schemas import REPORT, WEATHER, json_name
from tests.support import read_table_rows

_INTEGER_BITS = {"tinyint": 8, "int": 32, "bigint": 64}
_LENIENT_JSON_TOKENS = re.compile(
    r'("(?:[^"\\]|\\.)*")|\'([^\']*)\'|/\*.*?\*/|//[^\n]*|([A-Za-z_]\w*)(?=\s*:)',
    re.DOTALL,
)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def is_delayed(row):
    return 0 < row["label"] < 1_500_000


def parse_object(payload):
    def to_strict_json(token):
        double_quoted, single_quoted, unquoted_key = token.groups()
        text = single_quoted if unquoted_key is None else unquoted_key
        return double_quoted or (" " if text is None else json.dumps(text))

    try:
        parsed = json.loads(
            _LENIENT_JSON_TOKENS.sub(to_strict_json, payload or ""), parse_float=Decimal
        )
    except json.JSONDecodeError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_number(value, data_type="double"):
    """Parse the value as the given numeric SQL type, returning None if it is invalid or out of range."""
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        return None
    if not math.isfinite(number):
        return None
    if data_type == "double":
        return float(number)
    limit = 2 ** (_INTEGER_BITS[data_type] - 1)
    return int(number) if number == int(number) and -limit <= number < limit else None


def decode_report(payload):
    fields = parse_object(payload)
    if fields is None:
        return None
    report = {}
    for name, data_type in REPORT.items():
        value = fields.get(json_name(name))
        if data_type == "string":
            report[name] = None if value is None else str(value)
        else:
            report[name] = parse_number(0 if value is None else value, data_type)
            if report[name] is None:
                return None
    return report


def decode_example(payload):
    """Return ``(label, features)``, or None if the payload is invalid."""
    fields = parse_object(payload) or {}
    values = (
        fields["features"].get("values")
        if isinstance(fields.get("features"), dict)
        else None
    )
    if not isinstance(values, list) or len(values) != 9:
        return None
    numbers = [
        parse_number(value)
        for value in [0 if fields.get("label") is None else fields["label"], *values]
    ]
    return None if None in numbers else (numbers[0], numbers[1:])


def parse_id_number(raw_id, skip=0):
    token = [*(raw_id or "").split("_"), ""][1][skip:]
    return parse_number(token, "int") if re.fullmatch("[+-]?[0-9]+", token) else None


def get_rejection_stage(payload):
    report = decode_report(payload)
    if report is None:
        return "payload"
    if parse_id_number(report["route_id"]) is None:
        return "route"
    return "stop" if parse_id_number(report["stop_id"], skip=1) is None else None


def refine_messages(messages):
    """Return the records that the refine job is expected to publish."""
    reports = [
        {**row, **decode_report(row["payload"])}
        for row in messages
        if not get_rejection_stage(row["payload"])
    ]
    time_keys = ("batch_id", "month_no", "day_of_week", "hour_no")
    records = [
        {
            **{name: visit[0][name] for name in time_keys},
            "route_no": parse_id_number(visit[0]["route_id"]),
            "stop_no": parse_id_number(visit[0]["stop_id"], skip=1),
            **{
                name: sum(report[name] for report in visit) / len(visit)
                for name in WEATHER
            },
            "alert": max(report["alert"] for report in visit),
            "label": sum(report["departure_diff"] for report in visit),
        }
        for visit in group_rows(
            reports, *time_keys, "last_update_time", "route_id", "trip_id", "stop_id"
        ).values()
    ]
    trainable_batch_ids = {
        record["batch_id"] for record in records if is_delayed(record)
    }
    return [record for record in records if record["batch_id"] in trainable_batch_ids]


def extract_linear_features(record):
    leading_columns = (
        "route_no",
        "stop_no",
        "month_no",
        "day_of_week",
        "hour_no",
        "alert",
        "temperature",
    )
    return [
        *(float(record[name]) for name in leading_columns),
        record["rain"] + record["snow"],
        record["visibility"],
    ]


def is_in_train_split(batch_id, features):
    key = "|".join(str(int(value)) for value in [42, batch_id, *features[:5]])
    return int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100 < 70


def as_example(record):
    """Return the record with its linear feature vector ``x`` and ``is_train`` flag added."""
    x = extract_linear_features(record)
    return {**record, "x": x, "is_train": is_in_train_split(record["batch_id"], x)}


def read_archive_examples(data_dir):
    return [
        as_example(record)
        for record in read_table_rows(data_dir, "delay_records")
        if is_delayed(record)
    ]


def decode_example_messages(messages):
    examples = []
    for message in messages:
        if decoded := decode_example(message["payload"]):
            label, x = decoded
            examples.append(
                {
                    **message,
                    "label": label,
                    "x": x,
                    "is_train": is_in_train_split(message["batch_id"], x),
                }
            )
    return examples


def split_train_test(examples):
    return [row for row in examples if row["is_train"]], [
        row for row in examples if not row["is_train"]
    ]


def extract_labels(examples):
    return np.array([row["label"] for row in examples])


def raw_design(examples):
    """Build the unscaled design matrix: an intercept column of ones, followed by the features."""
    return np.array([[1.0, *row["x"]] for row in examples]).reshape(-1, 10)


def make_standardised_design(fit_examples, first_feature=0):
    """Return a function like `raw_design` that standardises features using statistics from ``fit_examples``."""
    x = raw_design(fit_examples)
    is_constant = x.min(axis=0) == x.max(axis=0)
    means = np.where(is_constant, x[0], x.mean(axis=0))
    scales = np.where(is_constant, 1.0, x.std(axis=0))
    means[0] = 0.0
    return lambda examples: ((raw_design(examples) - means) / scales)[
        :, [0, *range(first_feature + 1, 10)]
    ]


def mse(coefficients, design_fn, examples):
    return (
        float(
            np.mean(
                (design_fn(examples) @ coefficients - extract_labels(examples)) ** 2
            )
        )
        if examples
        else None
    )


def compute_gradient(coefficients, design_fn, examples):
    z = design_fn(examples)
    return z.T @ (z @ coefficients - extract_labels(examples)) / len(examples)


def fit_ridge(design_fn, examples):
    z = design_fn(examples)
    return np.linalg.solve(
        z.T @ z + np.diag([0] + [1] * (z.shape[1] - 1)), z.T @ extract_labels(examples)
    )


def coefficients_to_dict(coefficients):
    intercept, *weights = map(float, coefficients)
    return {
        "intercept": intercept,
        **{f"w{i}": weight for i, weight in enumerate(weights)},
    }


def learn_online(examples, start=(0.0,) * 10, standardise=False):
    """Return the online learning job's expected per-batch metrics and predictions."""
    coefficients, design_fn = np.array(start), None if standardise else raw_design
    history = []
    predictions = []
    n_seen = 0
    published_batch_id = None
    for batch_id, batch in sorted(group_rows(examples, "batch_id").items()):
        train, test = split_train_test(batch)
        if design_fn is None and not train:
            continue
        design_fn = design_fn or make_standardised_design(train)
        previous = coefficients
        if train:
            coefficients = previous - 0.01 * compute_gradient(
                previous, design_fn, train
            ) * [standardise, *[1] * 9]
        if np.abs(coefficients).max() > 1e140:
            break
        n_seen = n_seen + len(train)
        published_batch_id = batch_id if test else published_batch_id
        counts = {
            "n_train": len(train),
            "n_test": len(test),
            "n_seen": n_seen,
            "published_batch_id": published_batch_id,
        }
        errors = {
            "mse_before": mse(previous, design_fn, test),
            "mse": mse(coefficients, design_fn, test),
        }
        history.append(
            {
                "batch_id": batch_id,
                **counts,
                **coefficients_to_dict(coefficients),
                **errors,
                "mse_after": errors["mse"],
            }
        )
        predictions += [
            {**row, "prediction": float(value)}
            for row, value in zip(test, design_fn(test) @ coefficients)
        ]
    return history, predictions


def is_leaf(node):
    return None in (
        node["left_child"],
        node["right_child"],
        node["feature_index"],
        node["threshold"],
    )


def walk(nodes, record):
    """Return the record's root-to-leaf path. ``nodes`` maps ids to nodes, with the root first."""
    path = [next(iter(nodes.values()))]
    while not is_leaf(node := path[-1]):
        goes_left = record[TREE_FEATURES[node["feature_index"]]] <= node["threshold"]
        path.append(nodes[node["left_child" if goes_left else "right_child"]])
    return path


def index_nodes_by_id(nodes):
    return {
        node["node_id"]: node
        for node in sorted(nodes, key=lambda node: node["node_id"])
    }


def group_records_by_node(nodes, records):
    records_by_node = defaultdict(list)
    for record in records:
        for node in walk(nodes, record):
            records_by_node[node["node_id"]].append(record)
    return records_by_node


def select_columns(rows, columns):
    return [{name: row[name] for name in columns} for row in rows]
