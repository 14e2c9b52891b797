"""Run an external transcoder on every manifest video, inside the Spark tasks that hold the video data.

Failures, timeouts, empty output and a missing executable are all recorded as per-row outcomes.
Each task runs one active subprocess at a time, but starts the next one if the current one goes idle.
"""

from __future__ import annotations

import hashlib
import os
import re
import signal
import subprocess
import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks import storage
from clipworks.arrow import Record, map_records
from clipworks.functions.boxes import parse_box
from clipworks.kernels.containers import Content
from clipworks.operators.attempts import outcome_aggregates
from clipworks.operators.joins import join_lookup
from clipworks.operators.manifest import flag_videos, normalize_ids
from clipworks.operators.numbering import number_rows
from clipworks.operators.videos import batch_boxes_by_video
from clipworks.session import run_concurrently
from clipworks.sinks.files import copy_videos, write_video
from clipworks.sinks.versions import OutputFolder, Version
from clipworks.sources.media import read_video
from clipworks.workspace import Scratch, materialize

# Crop to the bounding box, convert to grayscale, and encode as H.264 with the fastest preset at default quality.
FFMPEG_COMMAND = (
    "ffmpeg -i {input} -vf crop={width}:{height}:{x1}:{y1},format=gray "
    "-c:v libx264 -preset ultrafast -crf 23 -loglevel error {output}"
)
TIMEOUT_SECONDS = 300.0
TOOL_MISSING_ERROR = "Tool not installed"

_BOXES_PER_TASK = 16
# Maximum number of videos in flight per task: one is being transcoded while the others are stalled or queued.
_MAX_CONCURRENT_VIDEOS = 6
_INITIAL_POLL_SECONDS = 0.1
# Held while a subprocess is actively using this worker's CPU core.
_CPU_LOCK = threading.Lock()
# Stderr up to this size is stored inline as the error. Longer output is saved to a file that the error references.
_MAX_MESSAGE_BYTES = 1 << 18
# Number of low bits of an attempt id that hold its sequence number within the run. The high bits hold the run.
_ATTEMPT_BITS = 40


class ExternalCommandError(Exception):
    """Raised when the command fails to produce output. The message is recorded as the outcome's error."""


def _build_error_message(stderr_path: Path, log_folder: str) -> str:
    stderr = storage.RandomAccessFile(str(stderr_path))
    tail = stderr[-_MAX_MESSAGE_BYTES:].decode(errors="replace").strip()
    if len(stderr) <= _MAX_MESSAGE_BYTES:
        return tail
    with stderr_path.open("rb") as stderr_file:
        log_path = (
            f"{log_folder}/{hashlib.file_digest(stderr_file, 'sha256').hexdigest()}.txt"
        )
    storage.write_bytes(log_path, storage.iter_chunks(stderr))
    return f"The whole message is in {log_path}. It ends:\n{tail}"


def _get_cpu_ticks_if_idle(session_id: int) -> int | None:
    """Return the total CPU ticks of a session's processes if all are idle, or None if any is busy or none is found."""
    process_stats = []
    for proc_dir in Path("/proc").glob("[0-9]*"):
        with suppress(OSError, IndexError):
            fields = (proc_dir / "stat").read_bytes().rpartition(b")")[2].split()
            if int(fields[3]) == session_id:
                process_stats.append(fields)
    if not process_stats or any(fields[0] in (b"R", b"D") for fields in process_stats):
        return None
    return sum(int(ticks) for fields in process_stats for ticks in fields[11:15])


def _wait_until_done_or_idle(
    session_id: int, wait_thread: threading.Thread, deadline: float
) -> None:
    """Poll with exponential backoff until the process exits, times out, or uses no CPU between two polls."""
    poll_interval = _INITIAL_POLL_SECONDS
    previous_ticks = None
    while (remaining := deadline - time.monotonic()) > 0:
        wait_thread.join(min(poll_interval, remaining))
        if not wait_thread.is_alive():
            return
        if (
            ticks := _get_cpu_ticks_if_idle(session_id)
        ) is not None and ticks == previous_ticks:
            return
        poll_interval = poll_interval * 1.5
        previous_ticks = ticks


def _start_process(command: list[str], stderr_path: Path) -> subprocess.Popen:
    with stderr_path.open("wb") as stderr_file:
        try:
            devnull_streams = {
                "stdin": subprocess.DEVNULL,
                "stdout": subprocess.DEVNULL,
            }
            return subprocess.Popen(
                command, stderr=stderr_file, start_new_session=True, **devnull_streams
            )
        except (FileNotFoundError, PermissionError) as error:
            raise ExternalCommandError(TOOL_MISSING_ERROR) from error
        except OSError as error:
            raise ExternalCommandError(
                f"Tool did not start: {error.strerror}"
            ) from error


@dataclass(frozen=True)
class ExternalCommand:
    """A command that runs without a shell, once per video and bounding box.

    ``arguments`` may contain the placeholders {input}, {output}, {x1}, {y1}, {x2}, {y2}, {width} and {height}.
    """

    arguments: Sequence[str]
    time_limit: float = TIMEOUT_SECONDS

    def _wait_for(self, command: list[str], stderr_path: Path) -> int:
        """Run the command and return its exit code. The timeout is measured from process start.

        Waits in a separate thread because ``Popen.wait`` polls when given a timeout.
        """
        with _CPU_LOCK:
            process = _start_process(command, stderr_path)
            deadline = time.monotonic() + self.time_limit
            wait_thread = threading.Thread(target=process.wait, daemon=True)
            wait_thread.start()
            _wait_until_done_or_idle(process.pid, wait_thread, deadline)
        wait_thread.join(max(deadline - time.monotonic(), 0))
        if wait_thread.is_alive():
            with suppress(ProcessLookupError):
                os.killpg(process.pid, signal.SIGKILL)
            wait_thread.join()
            raise ExternalCommandError("Processing timeout")
        return process.returncode

    def transcode(
        self, content: Content | None, box: Sequence[int], log_folder: str
    ) -> bytes:
        """Return the transcoded video. Files are staged in a temporary directory, so no partial output is left."""
        if content is None:
            raise ExternalCommandError("File not found")
        x1, y1, x2, y2 = box
        with TemporaryDirectory(prefix="transcode-") as temp_dir:
            input_path, output_path, stderr_path = (
                Path(temp_dir, name)
                for name in ("input.mp4", "output.mp4", "messages.txt")
            )
            storage.write_bytes(str(input_path), storage.iter_chunks(content))
            placeholders = dict(
                input=input_path,
                output=output_path,
                x1=x1,
                y1=y1,
                x2=x2,
                y2=y2,
                width=x2 - x1,
                height=y2 - y1,
            )
            command = [
                re.sub(
                    r"\{(\w+)}",
                    lambda match: str(placeholders.get(match[1], match[0])),
                    arg,
                )
                for arg in self.arguments
            ]
            if exit_code := self._wait_for(command, stderr_path):
                raise ExternalCommandError(
                    _build_error_message(stderr_path, log_folder)
                    or f"Exit status {exit_code}"
                )
            if not (output_path.is_file() and output_path.stat().st_size):
                raise ExternalCommandError("Output file not created or empty")
            return output_path.read_bytes()


def _transcode_boxes(
    requests: DataFrame,
    videos: DataFrame,
    command: ExternalCommand,
    output_folder: str,
    staging_folder: str,
    log_folder: str,
) -> DataFrame:
    """Transcode each distinct box of each video, and write the latest successful output of each batch of boxes.

    The output goes to ``output_folder`` if the video has a single batch, and to ``staging_folder`` otherwise.
    """

    def transcode_batch(batch: Record) -> Iterator[Record]:
        content, is_written = read_video(batch), False
        target_folder = (
            output_folder
            if batch["n_bundles"] == 1
            else f"{staging_folder}/{batch['bundle']}"
        )
        for box_record in batch["boxes"]:
            try:
                output = command.transcode(content, box_record["box"], log_folder)
            except ExternalCommandError as error:
                outcome = {"failure": str(error)}
            else:
                location = (
                    None
                    if is_written
                    else write_video(target_folder, batch["video_id"], output)
                )
                outcome, is_written = {
                    "n_bytes": len(output),
                    "location": location,
                }, True
            yield box_record | outcome | {"finished_at": datetime.now(UTC)}

    result_schema = "box array<int>, last_row bigint, failure string, n_bytes bigint, location string, finished_at timestamp"
    batches = batch_boxes_by_video(requests, videos, _BOXES_PER_TASK)
    return materialize(
        map_records(
            batches,
            transcode_batch,
            result_schema,
            carry=["video_id", "n_bundles"],
            at_once=_MAX_CONCURRENT_VIDEOS,
        )
    )


def _finalize_output_files(attempts: DataFrame, output_folder: str) -> DataFrame:
    written = attempts.filter("location IS NOT NULL")
    latest_staged = (
        written.filter("n_bundles > 1")
        .groupBy("video_id")
        .agg(F.expr("max_by(location, last_row) AS location"))
    )
    return copy_videos(latest_staged, output_folder).union(
        written.filter("n_bundles = 1").select("video_id", "location", "n_bytes")
    )


def transcode_videos(
    manifest: DataFrame,
    videos: DataFrame,
    command: ExternalCommand,
    output: str | None = None,
    run: int = 1,
) -> Version:
    """Run ``command`` once per distinct video and box in the manifest; duplicate rows share the attempt.

    The version contains one file in ``processed_videos`` per successful video id, taken from its last
    successful row, and the ``files``, ``outcomes`` and ``transcode_log`` tables. The report counts rows
    that failed because the executable is missing as ``n_tool_missing``, and other failures as ``n_faulty``.
    A failed command's stderr is kept in full: as the error, or in the ``messages`` folder if it exceeds 256 KB.
    """
    spark = manifest.sparkSession
    flagged = flag_videos(normalize_ids(manifest), videos, "has_file")
    requests = materialize(
        flagged.select(
            "row_no", "video_id", "has_file", parse_box(F.col("bbox")).alias("box")
        )
    )
    error_sql = "CASE WHEN NOT has_file THEN 'File not found' WHEN box IS NULL THEN 'Bbox parsing error' ELSE failure END"
    is_tool_missing = F.col("error") == TOOL_MISSING_ERROR
    metrics = outcome_aggregates() | {
        "n_tool_missing": F.count_if(is_tool_missing),
        "n_faulty": F.count_if(~is_tool_missing),
    }
    with OutputFolder(spark, output).new_version() as version, Scratch() as scratch:
        output_folder = version.path("processed_videos")
        valid_requests = requests.filter("has_file AND box IS NOT NULL")
        attempts = _transcode_boxes(
            valid_requests,
            videos,
            command,
            output_folder,
            scratch.folder(spark),
            version.path("messages"),
        )

        def log_outcomes() -> None:
            outcomes = join_lookup(
                requests, attempts, ["video_id", "box"], "left"
            ).selectExpr(
                f"int({run}) AS run",
                "row_no",
                "video_id",
                "n_bytes IS NOT NULL AS ok",
                f"{error_sql} AS error",
                "n_bytes",
                "coalesce(finished_at, current_timestamp()) AS finished_at",
            )
            numbered = number_rows(
                version.save("outcomes", outcomes, metrics), "place", ["row_no"]
            )
            id_exprs = (
                f"shiftleft(bigint(run), {_ATTEMPT_BITS}) + place AS attempt_id",
                "bigint(run) AS run_id",
            )
            version.save(
                "transcode_log",
                numbered.selectExpr(
                    *id_exprs, "video_id", "ok", "error", "finished_at"
                ),
            )

        run_concurrently(
            spark,
            log_outcomes,
            lambda: version.save(
                "files", _finalize_output_files(attempts, output_folder)
            ),
        )
    return version
