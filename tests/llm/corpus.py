"""Small synthetic corpora for the tests."""

import random
from contextlib import contextmanager

from lateline.llm.tables import CORPUS_TABLES
from lateline.sources.workspace import create_dataframe
from tests.support import add_file, session_settings

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\n\v\f\r",
        "one",
        "One  two\tthree\nfour",
        "É é\xa0x\x1cy\x85z",
        "\0 nul \0",
    ),
    *(
        "漢字 🚌 ﬁn ",
        "  leading and trailing  ",
        "<s> </s> <unk> <0x41>",
        "a\n\n \na\na \n#*$%&|<>",
        "x" * 3000,
    ),
    *("same " * 12, "same " * 12, "1 2 3 4 5 6 1 2 3 4 5 7"),
]
# Names that collide with the operators' temporary columns, and names that need quoting.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "count",
    "node",
    "due",
    "draw",
    "rank",
    "address",
    "row_key",
    "lane",
    "place",
    "a.b",
    "x y",
)


def prose(seed, n_words):
    """Generate sentences of random words mixed with a few frequent stop words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices("aeioutnsrlmd", k=rng.randint(4, 8)))
        word = (
            rng.choice(["of", "the", "a", "in", "to"]) if rng.random() < 0.4 else word
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choice(["", "", "", "", "", "", "", "", ",", "."]))
    return " ".join(words)


def junk(seed, n_words):
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed, n_words).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(word for word in words[: n_words // 2] for _ in range(2)),
    ][seed % 4]


def make_labelled_corpus(n_documents=300):
    """Return documents and their quality labels. Every fifth document is low quality."""
    texts = [
        (prose if doc_id % 5 else junk)(doc_id, 30 + doc_id % 90)
        for doc_id in range(n_documents)
    ]
    return make_documents(texts), [
        {"doc_id": doc_id, "quality": int(doc_id % 5 > 0)}
        for doc_id in range(n_documents)
    ]


def make_documents(texts, first_id=0):
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ["web", "web", "books", None][doc_id % 4],
        }
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_table(spark, table_name, rows, *extra_columns):
    """Create a DataFrame from the rows, adding `COLLIDING_COLUMNS` and ``extra_columns``, each set to its own name."""
    columns = (*COLLIDING_COLUMNS, *extra_columns)
    records = [{**row, **dict(zip(columns, columns))} for row in rows]
    return create_dataframe(
        spark,
        records,
        {**CORPUS_TABLES[table_name], **dict.fromkeys(columns, "string")},
    )


def assert_columns_preserved(rows):
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def write_corpus(folder, **tables):
    for name, schema in CORPUS_TABLES.items():
        add_file(f"{folder}/{name}.parquet", tables.get(name, []), schema)
    return str(folder)


@contextmanager
def finely_cut(spark):
    """Simulate a large input with multiple partitions, tiny Arrow batches and no automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield
