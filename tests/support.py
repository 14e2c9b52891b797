"""Helpers for building small collections and comparing results."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_INTS = pa.list_(pa.int32())
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_INSTANCE_TYPE = pa.struct({"video_id": _TEXT, "bbox": _INTS, "split": _TEXT})
ARROW_SCHEMAS = {
    "annotations": {
        "entry_no": pa.int64(),
        "gloss": _TEXT,
        "instances": pa.list_(_INSTANCE_TYPE),
    },
    "clip_index": {
        "video_id": _TEXT,
        "subset": _TEXT,
        "action": _INTS,
        "row_no": pa.int64(),
    },
    "manifest_rows": {
        "row_no": pa.int64(),
        **dict.fromkeys(["video_id", "bbox", "split", "gloss", "url"], _TEXT),
    },
    "vocabulary": {"line_no": pa.int64(), "code": pa.int32(), "gloss": _TEXT},
    "inbox_files": {
        "file_no": pa.int64(),
        "kind": _TEXT,
        "sent_at": _TIME,
        "body": _TEXT,
    },
    "videos": {"video_id": _TEXT, "modified_at": _TIME, "content": pa.binary()},
    "inbox_videos": {
        "file_no": pa.int64(),
        "file_name": _TEXT,
        "modified_at": _TIME,
        "content": pa.binary(),
    },
    "transcode_log": {
        **{"attempt_id": pa.int64(), "run_id": pa.int64(), "video_id": _TEXT},
        **{"ok": pa.bool_(), "error": _TEXT, "finished_at": _TIME},
    },
    "stored_clips": {"path": _TEXT, "shape": _INTS, "data": pa.binary()},
    "frame_features": {
        "video_id": _TEXT,
        "t": pa.int32(),
        "features": pa.list_(pa.float32()),
    },
    "logit_log": {
        **{
            "run_id": pa.int64(),
            "epoch": pa.int32(),
            "phase": _TEXT,
            "seq_no": pa.int64(),
            "video_id": _TEXT,
        },
        **{"label": pa.int32(), "logits": pa.list_(pa.float32()), "logged_at": _TIME},
    },
    "hand_images": {
        "image_id": pa.int64(),
        "split": _TEXT,
        "pixels": pa.list_(pa.float64()),
        "label": pa.int32(),
    },
    "model_weights": {"name": _TEXT, "shape": _INTS, "weights": pa.list_(pa.float64())},
}
ARROW_SCHEMAS["backbone_weights"] = ARROW_SCHEMAS["model_weights"]


def write_rows(path, table_name, rows):
    """Write tuples or dicts to a single Parquet file using the schema of ``table_name``."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(ARROW_SCHEMAS[table_name], row, strict=True))
        )
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(ARROW_SCHEMAS[table_name])), path
    )


def write_collection(folder, **tables):
    """Write every table of a collection. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        write_rows(
            Path(folder) / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(conn.sql(statement))


def as_tuples(table):
    """Convert a DataFrame, an Arrow table or a list of sequences to a list of tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    rows = (
        (row.values() for row in table.to_pylist())
        if isinstance(table, pa.Table)
        else table
    )
    return [
        tuple(v.tolist() if isinstance(v, (np.ndarray, np.generic)) else v for v in row)
        for row in rows
    ]


def _contains_float(value):
    return isinstance(value, float) or (
        isinstance(value, list) and any(isinstance(v, float) for v in value)
    )


def _is_close(a, b, rel, tolerance):
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, rel, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=tolerance)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, tolerance=1e-12):
    """Assert multiset equality. Rows are paired by their non-float columns, and floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            as_tuples(table),
            key=lambda row: repr([v for v in row if not _contains_float(v)]),
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, rel, tolerance
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def read_csv_rows(uri):
    """Read a directory's CSV part files in order, using Python's ``csv`` module."""
    records = []
    for part_file in sorted(to_local_path(uri).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as lines:
            records += csv.DictReader(lines)
    return records


def read_text_lines(uri):
    return [
        line
        for part_file in sorted(to_local_path(uri).glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df):
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
