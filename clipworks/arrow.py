"""Utilities for running NumPy code on DataFrame partitions using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipworks.session import tune_worker_memory, ship_package

Record = dict[str, Any]
BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_OUTPUT_BYTES = 4 << 20
_OUTPUT_ROWS = 4096


def get_task_count(df: DataFrame, tasks_per_core: int = 1) -> int:
    """Return one task per input partition, with a minimum of ``tasks_per_core`` tasks per core."""
    return max(
        df.rdd.getNumPartitions(),
        df.sparkSession.sparkContext.defaultParallelism * tasks_per_core,
    )


def repartition_small_scan(df: DataFrame, tasks_per_core: int = 1) -> DataFrame:
    """Repartition a small scan across all cores before expensive work. Large scans and streams are unchanged."""
    if df.isStreaming:
        return df
    n_tasks = get_task_count(df, tasks_per_core)
    return df if n_tasks == df.rdd.getNumPartitions() else df.repartition(n_tasks)


def map_partitions(
    rows: DataFrame, work: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``work`` with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(work, schema)


def _output_schema(rows: DataFrame, carry: Sequence[str], adds: str) -> StructType:
    return StructType(
        [rows.schema[name] for name in carry] + StructType.fromDDL(adds).fields
    ).toNullable()


def _map_concurrently(
    work: Callable[[Record], Iterable[Record]], records: Iterable[Record], at_once: int
) -> Iterator[tuple[Record, Iterable[Record]]]:
    """Yield ``(record, results)`` pairs in completion order, with at most ``at_once`` records in flight."""
    if at_once == 1:
        yield from ((record, work(record)) for record in records)
        return
    with ThreadPoolExecutor(at_once) as pool:
        pending = set()
        for record in records:
            pending.add(pool.submit(lambda item: (item, list(work(item))), record))
            if len(pending) == at_once:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
        yield from (future.result() for future in as_completed(pending))


def map_records(
    rows: DataFrame,
    work: Callable[[Record], Iterable[Record]],
    adds: str,
    carry: Sequence[str] = (),
    at_once: int = 1,
) -> DataFrame:
    """Flat-map each large input row, such as a video, to zero or more output rows.

    ``work`` yields the columns declared in the DDL schema ``adds``; omitted columns are null. The ``carry``
    columns are copied from the input row. Output is flushed in small batches, however much one row produces.
    For I/O-bound work, a task can process ``at_once`` rows in threads; each row's results are then buffered
    until that row completes.
    """
    schema = _output_schema(rows, carry, adds)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tune_worker_memory()
        buffer, buffered_bytes = [], 0
        records = (record for batch in batches for record in batch.to_pylist())
        for record, results in _map_concurrently(work, records, at_once):
            passthrough = {name: record[name] for name in carry}
            for result in results:
                buffer.append(passthrough | result)
                buffered_bytes += sum(
                    len(value)
                    for value in buffer[-1].values()
                    if isinstance(value, bytes)
                )
                if buffered_bytes >= _OUTPUT_BYTES or len(buffer) >= _OUTPUT_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_partitions(rows, process_partition, schema)


def slices(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            yield batch.slice(start, n_rows)


def map_batch_slices(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Record],
    adds: str,
    carry: Sequence[str],
    slicer: BatchFunction,
) -> DataFrame:
    """Compute the ``adds`` columns for each slice produced by ``slicer``, passing the ``carry`` columns through."""
    schema = _output_schema(rows, carry, adds)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slicer(batches):
            yield pa.RecordBatch.from_pydict(
                {name: batch[name] for name in carry} | work(batch), arrow_schema
            )

    return map_partitions(rows, process_partition, schema)


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Return a zero-copy view of an Arrow list array as a matrix with ``width`` columns."""
    return list_array.flatten().to_numpy().reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def create_small_dataframe(
    spark: SparkSession, records: list[Record], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as a model's layers or epochs."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
