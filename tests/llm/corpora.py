"""Small synthetic corpora and helpers for the tests."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def tokenize_alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(seed, n_words, vocabulary=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-4, "One"),
    (-5, "Ünï ÉCOLE İstanbul ΟΔΟΣ ß é 漢字 😀 a b  c \x00 \x1f d\x85 e"),
    (-6, "the same row twice in full"),
    (-6, "the same row twice in full"),
    (-7, "one id with two texts"),
    (-7, "two texts with one id"),
    (None, "a row without an id"),
    (None, None),
    (-8, generate_text(0, 60_000, vocabulary=500)),
    (-9, "x" * 100_000),
]


def create_df(
    spark, rows, schema="doc_id bigint, text string", partitions=3, **extra_columns
):
    """Create a DataFrame from ``rows``. ``extra_columns`` adds literal columns, e.g. to test name collisions."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    literal_exprs = [f"{value!r} AS `{name}`" for name, value in extra_columns.items()]
    return (
        spark.createDataFrame(table, schema)
        .repartition(partitions)
        .selectExpr("*", *literal_exprs)
    )


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement))


def uses_python_execution(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow|RDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
