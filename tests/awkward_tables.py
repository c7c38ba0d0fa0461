"""Small synthetic test tables of edge-case rows, shuffled and split across several files."""

import math
import random
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from lateline.functions.features import TREE_FEATURES
from lateline.schemas import REPORT_DOUBLE_COLUMNS, WEATHER
from tests.support import (
    DEFAULT_REPORT,
    make_messages,
    make_example_payload,
    make_report_payload,
    write_table,
)

EDGE_CASE_IDS = ["", "OP", "OP_", "OP__415", "OP_31_4", "_415", "OP_0050\n"]
EDGE_CASE_IDS += ["OP_+50", "OP_-8", "OP_ 27", "OP_０４", "OP_2.5"]
EDGE_CASE_DELAYS = [
    0.0,
    1.0,
    -1.0,
    1_499_999.0,
    1_500_000.0,
    -1_500_000.0,
    1.7e9,
    -1.7e9,
]

JSON_INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"whole":true} junk',
    '],"items":[{"hour":4}',
    ",{}",
    ",null",
    "]}",
]
EDGE_CASE_REPORT_PAYLOADS = [
    *(
        None,
        "",
        " \n",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{}",
        "{} {}",
        "{}]",
        '{"month":1',
        "timed out",
    ),
    '{"routeId":"OP_1","stopId":"OP_F2","departureDiff":5} trailing',
    "/* sent again */ {routeId:'OP_1', stopId:\"OP_F2\", departureDiff:'5', hour:7.0} // end",
    '{"routeId":"OP_1","stopId":"OP_F2","departureDiff":"n/a","departureDiff":9,"month":"7"}',
    '{"routeId":"OP_1","stopId":"OP_F2","departureDiff":9,"departureDiff":null,"tripId":17}',
    '{"routeId":"OP_1","stopId":"OP_F2","diag":{"hour":true},"Hour":"x","broken":1,"whole":false,"x":NaN}',
    '{"routeId":"OP_1","stopId":"OP_F2","lastUpdateTime":1.0E4,"alert":"-128","value":"1e3","":0}',
    *(
        f'{{"alert":{value}}}'
        for value in (127, 128, 200, -129, 1.5, "true", '""', "[1]")
    ),
    *(
        f'{{"hour":{value}}}'
        for value in (
            2147483647,
            2147483648,
            '"7.0"',
            '" 7 "',
            '"7.5"',
            "1e-30",
            '"0x7"',
        )
    ),
    *(
        f'{{"lastUpdateTime":{value}}}'
        for value in (2**63 - 1, 2**63, f'"{2**63 - 1}"')
    ),
    *(
        f'{{"rain":{value}}}'
        for value in (
            "NaN",
            '"NaN"',
            "-Infinity",
            "1e999",
            '"7d"',
            '" "',
            "{}",
            "false",
        )
    ),
    *(
        f'{{"routeId":"OP_1","stopId":"OP_F2","departureDiff":5}}{suffix}'
        for suffix in JSON_INJECTION_SUFFIXES
    ),
    *(
        f'{{"tripId":"a:1.00000000000000001,",/* " */"lastUpdateTime":{2**53 + 1}.0{gap}}}'
        for gap in ("", " ", "//\n")
    ),
    *(
        f'{{"hour":{value}}}'
        for value in ("7.0000000000000001", "7.0000000000000000", "07.0000000000000000")
    ),
]

_NINE_FEATURE_VALUES = "1,2,3,4,5,6,7,8,9"
EDGE_CASE_EXAMPLE_PAYLOADS = [
    *(None, "", "null", "[]", "{}", '{"label":1,"features":{"values":[1,2'),
    *(
        f'{{"label":{label},"features":{{"values":[{_NINE_FEATURE_VALUES}]}}}}'
        for label in ("null", '"5"', '"late"', "NaN", -3, "[]")
    ),
    *(
        f'{{"features":{{"values":[1,2,3,4,5,6,7,8{end}]}}}}'
        for end in ("", ",9", ",9,10", ",null", ',"9"', ",[9]")
    ),
    *(
        f'{{"features":{{"values":[1,2,3,4,5,6,7,8,{last}]}}}}'
        for last in ('"NaN"', "Infinity", "true", '""')
    ),
    f'{{"label":1,"features":[{_NINE_FEATURE_VALUES}]}}',
    f'{{"label":1,"features":"{{\\"values\\":[{_NINE_FEATURE_VALUES}]}}"}}',
    f'{{"label":1,"features":{{"values":"[{_NINE_FEATURE_VALUES}]"}}}}',
    f'{{"label":"x","features":7,"label":2,"features":{{"values":0,"values":[{_NINE_FEATURE_VALUES}]}}}}',
    f'{{"label":1,"features":{{"values":[{_NINE_FEATURE_VALUES}]}},"features":null}}',
    f'{{"label":1,"features":{{"values":[{_NINE_FEATURE_VALUES}]}},"features":7}}',
    f'{{"label":1,"features":{{"values":[{_NINE_FEATURE_VALUES}]}}}} trailing',
    *(
        f'{{"label":1,"features":{{"values":[{_NINE_FEATURE_VALUES}]}}}}{suffix}'
        for suffix in JSON_INJECTION_SUFFIXES
    ),
    "{/* sent again */ label:'4', features:{values:[-1.9,-0.5,3.7,4,5,6,7,8,9]}}",
]


def _make_report(draw):
    report = {
        **DEFAULT_REPORT,
        "month_no": draw.choice([1, 1, 1, 2]),
        "hour_no": draw.choice([0, 8, 8, 17]),
        "last_update_time": draw.choice(
            [-1, 0, 1799, 1800, 3599, 3600, 7300, 90_000, 1_700_000_000_000]
        ),
        "route_id": draw.choice(["OP_0050", "OP_0050", "OP_50", "RG_0007"]),
        "trip_id": draw.choice(["T1", "T1", "t1", ""]),
        "stop_id": draw.choice(
            ["OP_F01234", "OP_101234", "OP_F2", "OP_🚌3", "OP_Ｚ4", "OP_F5"]
        ),
        "vehicle_model": draw.choice(["Brévik", "Brévik", " bus"]),
        **{name: draw.choice([0.0, -0.0, 0.25, 3.5, 12.0]) for name in WEATHER},
        "departure_diff": float(draw.randrange(-60, 300)),
        "arrival_diff": float(draw.randrange(-60, 300)),
        "alert": draw.choice([0, 0, 0, 1, 2]),
    }
    edge_cases = [
        (draw.choice(["route_id", "stop_id"]), draw.choice(EDGE_CASE_IDS)),
        ("departure_diff", draw.choice(EDGE_CASE_DELAYS)),
        (
            draw.choice(REPORT_DOUBLE_COLUMNS),
            draw.choice([math.nan, math.inf, -math.inf]),
        ),
        *[(draw.choice(list(report)), None) for _ in range(5)],
    ]
    return {
        **report,
        **{name: value for name, value in edge_cases if draw.random() < 0.06},
    }


def observations(draw, n_rows):
    batch_ids = [
        -61,
        -1,
        0,
        1,
        59,
        60,
        3599,
        3600,
        86_399,
        86_400,
        86_400,
        86_400,
        86_400,
    ]
    rows = [
        {"batch_id": draw.choice(batch_ids), **_make_report(draw)}
        for _ in range(n_rows)
    ]
    rows += [
        {**row, "batch_id": draw.choice([row["batch_id"], 90_000])}
        for row in rows[: n_rows // 5]
    ]
    if n_rows:
        rows += [{"batch_id": 7, **DEFAULT_REPORT, "rain": math.nan}]
        rows += [{"batch_id": 8, **DEFAULT_REPORT, "departure_diff": 1_000_000.0}] * 2
    return draw.sample(rows, len(rows))


def observation_messages(draw, n_rows):
    messages = [
        (draw.choice([11, 12, 12, 14, 15]), make_report_payload(**_make_report(draw)))
        for _ in range(n_rows)
    ]
    if n_rows:
        messages += [
            (draw.choice([11, 14]), payload) for payload in EDGE_CASE_REPORT_PAYLOADS
        ]
        messages += [
            (batch_id, make_report_payload(trip_id="alone"))
            for batch_id in (16, 17, 18, 19)
        ]
        messages += [
            (10, make_report_payload(departure_diff=-5.0)),
            (13, "broken"),
        ] + messages[:40]
    return make_messages(draw.sample(messages, len(messages)))


def example_messages(draw, n_rows):
    def make_example(batch_id):
        visit_key = [
            draw.randrange(1, 9),
            draw.randrange(1, 9),
            batch_id % 2,
            draw.randrange(1, 8),
            draw.randrange(9),
        ]
        features = [
            *visit_key,
            draw.choice([0, 0, 1]),
            draw.uniform(-3, 3),
            0.1,
            draw.uniform(0, 1),
        ]
        return batch_id, make_example_payload(
            20 + 3 * features[4] + draw.gauss(0, 2), features
        )

    messages = [make_example(draw.choice([21, 22, 22, 25, 26])) for _ in range(n_rows)]
    if n_rows:
        messages += [
            (draw.choice([22, 25]), payload) for payload in EDGE_CASE_EXAMPLE_PAYLOADS
        ]
        messages += (
            [make_example(batch_id) for batch_id in range(27, 36)]
            + [(20, "broken"), (23, None)]
            + messages[:20]
        )
    return make_messages(draw.sample(messages, len(messages)))


def _make_record(draw):
    hour_no = draw.choice([0, 7, 8, 17])
    rain = draw.choice([0.0, 0.0, 0.3, 2.5])
    label = float(round(40 + 9 * hour_no + 60 * rain + draw.gauss(0, 30)))
    return {
        "batch_id": draw.randrange(-3, 40) * 86_400 + draw.choice([0, 1, 86_399]),
        "month_no": draw.choice([0, 1, 1, 2]),
        "day_of_week": 3,
        "hour_no": hour_no,
        "route_no": draw.choice([-8, 50, 50, 50, 415, draw.randrange(1000, 1040)]),
        "stop_no": draw.randrange(1, 12),
        "temperature": round(draw.gauss(10, 8), 2),
        "humidity": 0.1,
        "pressure": 1e6 + draw.randrange(40) / 4,
        "snow": draw.choice([0.0, 0.0, 0.0, 1.5]),
        "rain": rain,
        "visibility": 10_000 - 100.0 * hour_no,
        "alert": draw.choice([0, 0, 0, 2]),
        "label": (
            draw.choice([0.0, 1.0, -30.0, 1_500_000.0, -1.6e9])
            if draw.random() < 0.15
            else label
        ),
    }


def delay_records(draw, n_rows):
    records = [_make_record(draw) for _ in range(n_rows)]
    records += records[: n_rows // 10]
    ids = draw.sample(range(-len(records), 5 * len(records)), len(records))
    return [
        {"record_id": record_id, **record} for record_id, record in zip(ids, records)
    ]


def linear_models(draw):
    def make_model(day, weight_scale):
        weights = [draw.gauss(0, weight_scale) for _ in range(9)]
        return {
            "batch_id": day * 86_400,
            "weights": weights,
            "intercept": draw.gauss(100, 20),
            "n_train": 10,
        }

    models = [
        make_model(0, 0.0),
        make_model(3, 1e12),
        make_model(9, 0.01),
        make_model(30, 0.02),
    ]
    return [*models, {**models[2], "batch_id": 20 * 86_400 + 1}]


def tree_nodes(draw):
    """Build an unbalanced tree of depth 20, with one incomplete split that ends traversal early."""
    ids, nodes = count(10), []

    def build_subtree(depth, is_leftmost):
        node = {"node_id": next(ids), "prediction": float(draw.randrange(4, 16) * 20)}
        nodes.append(node)
        if depth < (20 if is_leftmost else 5):
            feature_index = draw.randrange(len(TREE_FEATURES))
            values = [
                _make_record(draw)[TREE_FEATURES[feature_index]]
                for _ in range(8 if is_leftmost else 1)
            ]
            node.update(feature_index=feature_index, threshold=float(max(values)))
            node.update(
                right_child=build_subtree(depth + 1, False),
                left_child=build_subtree(depth + 1, is_leftmost),
            )
        return node["node_id"]

    build_subtree(0, True)
    nodes[2]["threshold"] = None
    return nodes


def _write_envelopes(data_dir, n_rows):
    arrival_diffs = [
        "17",
        " 42 ",
        "+17",
        "-12.5",
        "12.",
        ".5",
        "1,5",
        "1e3",
        "\t7",
        "7\n",
        "",
        "n/a",
        None,
    ]
    timestamps = [-1, 0, 3600, 86_399, 1_700_000_000_000, None]
    ids = {
        "route_id": "OP_",
        "trip_id": "T1",
        "stop_id": "OP_F2",
        "vehicle_model": " bus",
    }
    readings = dict.fromkeys(
        ["temperature", "humidity", "pressure", "rain_intensity"], 1.5
    )
    rows = [
        {
            "envelope_id": i,
            "vehicle": {
                **ids,
                "last_update_time": timestamps[i % 6],
                "departure_diff": 5,
                "arrival_diff": raw_diff,
            },
            "weather": (
                {**readings, "snow_intensity": math.nan, "visibility": 900}
                if i % 3
                else None
            ),
        }
        for i, raw_diff in enumerate(arrival_diffs)
    ]
    rows += [{"envelope_id": 99, "vehicle": None, "weather": None}]
    table = pa.Table.from_pylist(rows * 2)
    weather_type = pa.struct(
        [*table.schema.field("weather").type][:-1]
        + [pa.field("visibility", pa.int32())]
    )
    table = table.set_column(2, "weather", table["weather"].cast(weather_type))
    for name in ("month_no", "day_of_week"):
        table = table.append_column(name, pa.array([3] * len(table), pa.int32()))
    pq.write_table(table[:n_rows], f"{data_dir}/vehicle_envelopes.parquet")


def write_all_tables(data_dir, n_rows=600):
    rng = random.Random(5)
    for make_rows in (
        observations,
        observation_messages,
        example_messages,
        delay_records,
    ):
        write_table(data_dir, make_rows.__name__, make_rows(rng, n_rows), n_files=3)
    write_table(data_dir, "linear_models", linear_models(rng))
    write_table(data_dir, "tree_nodes", tree_nodes(rng), n_files=2)
    _write_envelopes(data_dir, n_rows)
    return str(data_dir)
