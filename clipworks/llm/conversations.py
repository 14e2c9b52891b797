"""Split conversations into bounded-size chunks, so that no row or task has to hold a very long conversation.

A *turns* table has ``conv_id, turn, role, text``. Conversations are ordered by ascending ``turn``, nulls first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clipworks.arrow import map_partitions, slices
from clipworks.llm.scratch import ScratchSpace
from clipworks.session import configure_for_large_rows

MAX_TURNS_PER_CHUNK = 8192
_DIGEST_BATCH_SIZE = 4096


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, replace null roles and texts with empty strings, and drop null ``conv_id`` rows."""
    configure_for_large_rows(turns.sparkSession)
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    return turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", *string_exprs
    )


@dataclass(frozen=True)
class ConversationChunks:
    """Chunks with columns ``conv_id, piece, turns``. ``piece`` increases within a conversation, with gaps.

    Each chunk in ``whole`` is a complete conversation. The few in ``split`` lie at a batch boundary and may be partial.
    """

    whole: DataFrame
    split: DataFrame

    def numbered(self) -> DataFrame:
        """Explode to one row per turn, with its 0-based ``position`` in the conversation."""
        preceding_chunks = (
            Window.partitionBy("conv_id")
            .orderBy("piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sizes = self.split.select("conv_id", "piece", F.size("turns").alias("size"))
        starts = sizes.select(
            "conv_id", "piece", F.sum("size").over(preceding_chunks).alias("start")
        )
        chunks = self.whole.unionByName(
            self.split.join(starts, ["conv_id", "piece"]), allowMissingColumns=True
        )
        turns = chunks.select(
            "conv_id", "start", F.posexplode("turns").alias("offset", "fields")
        )
        return turns.selectExpr(
            "conv_id", "coalesce(start, 0) + offset AS position", "fields.*"
        )


def chunk_conversations(
    turns: DataFrame, scratch: ScratchSpace, piece_turns: int = MAX_TURNS_PER_CHUNK
) -> ConversationChunks:
    """Sort rows by ``conv_id`` and then by the other columns, and store them in chunks of at most ``piece_turns``.

    Rows are range-partitioned, so one conversation, or the duplicates of one row, may span any number of tasks.
    """
    fields = [name for name in turns.columns if name != "conv_id"]

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, batch in enumerate(
            slices(batches, piece_turns), start=TaskContext.get().partitionId() << 32
        ):
            conv_ids, starts = np.unique(batch["conv_id"].to_numpy(), return_index=True)
            turn_lists = pa.ListArray.from_arrays(
                [*starts, len(batch)], batch.select(fields).to_struct_array()
            )
            is_complete = (conv_ids > conv_ids[0]) & (conv_ids < conv_ids[-1])
            columns = [
                conv_ids,
                np.full(len(starts), chunk_id),
                turn_lists,
                is_complete,
            ]
            yield pa.record_batch(columns, ["conv_id", "piece", "turns", "whole"])

    partitioned = turns.withColumn(
        "_source", F.spark_partition_id()
    ).repartitionByRange("conv_id", *fields, "_source")
    sorted_turns = partitioned.drop("_source").sortWithinPartitions("conv_id", *fields)
    schema = f"conv_id bigint, piece bigint, turns array<{turns.select(fields).schema.simpleString()}>, whole boolean"
    chunks = scratch.store(
        map_partitions(sorted_turns, build_chunks, schema), partition_by=["whole"]
    )
    return ConversationChunks(
        chunks.where("whole").drop("whole"), chunks.where("NOT whole").drop("whole")
    )


def sha256_of_parts(parts: DataFrame, keys: Sequence[str], separator: str) -> DataFrame:
    """Return the hex ``sha256`` of each key's non-empty ``text`` values, concatenated in ``part`` order.

    A row marked ``whole`` is the only row for its key and is hashed without a shuffle. The other rows
    are hashed incrementally, so the concatenated text is never materialized.
    """
    whole_digests = parts.where("whole").select(
        *keys, F.sha2("text", 256).alias("sha256")
    )
    schema = whole_digests.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
        ):
            digest, prefix = hashlib.sha256(), b""
            for row in rows:
                if row["text"]:
                    digest.update(prefix + row["text"])
                    prefix = separator.encode()
            yield {key: row[key] for key in keys} | {"sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while batch_rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    split_parts = parts.where("NOT whole").select(
        *keys, "part", F.col("text").cast("binary")
    )
    return whole_digests.union(
        map_partitions(
            split_parts.repartition(*keys).sortWithinPartitions(*keys, "part"),
            hash_partition,
            schema,
        )
    )
