"""Reports on a table of conversation turns, with lists and transcripts reduced to checksums."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.llm.conversations import sha256_of_parts
from clipworks.llm.prefix_trie import build_trie
from clipworks.llm.repair import METRIC_COLUMNS, repair_conversations, repair_report
from clipworks.llm.scratch import ScratchSpace, store

_EMPTY_SHA256 = hashlib.sha256().hexdigest()


def prefix_report(
    turns: DataFrame, conv_ids: DataFrame | None = None, **size_options: int
) -> DataFrame:
    """Return the nodes from ``build_trie``, counting each code point as one token.

    ``ends_sha256`` is the checksum of the ascending, comma-separated ids of the conversations that end at a node.
    """
    node_keys = ["conv_id", "depth"]
    with ScratchSpace() as scratch:
        trie = build_trie(turns, scratch, conv_ids, **size_options)
        id_lists = trie.ends.withColumn(
            "text", F.array_join(F.col("conv_ids").cast("array<string>"), ",")
        )
        nodes = trie.nodes.join(
            sha256_of_parts(id_lists, node_keys, ","), node_keys, "left"
        ).fillna(_EMPTY_SHA256, "sha256")
        return store(
            nodes.drop("n_chars").withColumnsRenamed(
                {"saved_chars": "saved_tokens", "sha256": "ends_sha256"}
            )
        )


def structure_report(
    turns: DataFrame, conv_ids: DataFrame | None = None, **size_options: int
) -> DataFrame:
    """Return the ``repair_report`` with a checksum of each repaired conversation, formatted as ``role:text`` lines.

    ``conv_ids`` may list additional conversations. Those without turns are reported with no violations or edits.
    """
    with ScratchSpace() as scratch:
        repaired = scratch.store(
            repair_conversations(turns, scratch, **size_options), partition_by=["whole"]
        )
        transcript_expr = (
            r"array_join(transform(turns, x -> x.role || ':' || x.text), '\n') AS text"
        )
        transcript_parts = repaired.selectExpr(
            "conv_id", "piece AS part", "whole", transcript_expr
        )
        report = repair_report(repaired).join(
            sha256_of_parts(transcript_parts, ["conv_id"], "\n"), "conv_id"
        )
        if conv_ids is not None:
            distinct_ids = (
                conv_ids.filter("conv_id IS NOT NULL")
                .selectExpr("bigint(conv_id) AS conv_id")
                .distinct()
            )
            defaults = dict.fromkeys(METRIC_COLUMNS, 0) | {
                "audit": "",
                "sha256": _EMPTY_SHA256,
            }
            report = report.join(distinct_ids, "conv_id", "full").fillna(defaults)
        return store(report.withColumnRenamed("sha256", "repaired_sha256"))
