"""Run a sequence of corpus stages as a single resumable job."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clipworks import storage
from clipworks.llm.scratch import tidy, write_table
from clipworks.llm.tables import read_documents, read_table
from clipworks.sinks.versions import OutputFolder, fingerprint
from clipworks.workspace import new_temp_path

# A stage takes the Spark session, the current documents and the corpus directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PROGRESS_FILE = "progress.json"


def _get_file_metadata(spark: SparkSession, folder: str, table: str) -> DataFrame:
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    return read_table(spark, folder, table).select(*metadata_columns).distinct()


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    tables: Sequence[str],
    output: str | None = None,
    name: str = "result",
) -> DataFrame:
    """Apply the stages to a corpus's documents and publish the final result as table ``name`` in ``output``.

    Each intermediate result is checkpointed to the shared folder and deleted once the next stage completes,
    so a successful run leaves only its result. An interrupted run also leaves its last checkpoint.
    The next run on ``output`` resumes from it, unless the files of the input ``tables`` or the names
    of the completed stages have changed. A run never deletes a checkpoint written by an earlier run.
    """
    folder = OutputFolder(spark, output)
    progress_path = f"{folder.folder}/{_PROGRESS_FILE}"
    stage_names = [stage_name for stage_name, _ in stages]
    input_fingerprint = fingerprint(
        *(_get_file_metadata(spark, data_dir, table) for table in tables)
    )
    saved_state = (
        json.loads(storage.read_bytes(progress_path))
        if storage.exists(progress_path)
        else {}
    )
    docs = read_documents(spark, data_dir)
    n_completed = 0
    previous_checkpoint = None
    if (
        saved_state.get("inputs") == input_fingerprint
        and saved_state["table"]
        and storage.exists(saved_state["table"])
    ):
        if saved_state["finished"] == stage_names[:-1][: len(saved_state["finished"])]:
            docs = spark.read.parquet(saved_state["table"])
            n_completed = len(saved_state["finished"])
    for stage_index in range(n_completed, len(stages)):
        checkpoint = (
            new_temp_path(spark, "stage") if stage_index < len(stages) - 1 else None
        )
        with tidy():
            docs = stages[stage_index][1](spark, docs, data_dir)
            if checkpoint:
                docs = write_table(docs, checkpoint)
            else:
                with folder.new_version() as version:
                    docs = version.save(name, docs)
        progress = {
            "inputs": input_fingerprint,
            "finished": stage_names[: stage_index + 1],
            "table": checkpoint,
        }
        storage.write_bytes(progress_path, json.dumps(progress).encode())
        if previous_checkpoint:
            fs, path = storage.get_hadoop_path(spark, previous_checkpoint)
            fs.delete(path, True)
        previous_checkpoint = checkpoint
    return docs
