"""Transcoding tests using a stub shell script whose behaviour depends on the bounding box's x1 coordinate."""

import sys
import time

import pytest

from clipworks.arrow import map_records
from clipworks.plans.transcoding import (
    ExternalCommand,
    ExternalCommandError,
    transcode_videos,
)
from clipworks.sources.tables import TableCollection
from tests.made_up import timestamp_at
from tests.support import assert_same_rows, to_local_path, write_collection

SCRIPT = """
case $3 in
    1) echo partial > "$2"; echo 'bad box' >&2; exit 1;;
    2) (sleep 3; touch "$5") & wait;;
    3) touch "$2";;
    4) ;;
    5) exit 7;;
    *) cat "$1" > "$2"; printf " $4" >> "$2";;
esac
"""
EMPTY_OUTPUT_ERROR = "Output file not created or empty"
EXPECTED_ERRORS = [
    None,
    "bad box",
    "Processing timeout",
    EMPTY_OUTPUT_ERROR,
    EMPTY_OUTPUT_ERROR,
    "Exit status 7",
]


def test_records_an_outcome_for_every_success_and_failure_mode(spark, tmp_path, output):
    cases = [("1", f"[{x}, 0, 9, 9]", error) for x, error in enumerate(EXPECTED_ERRORS)]
    cases += [
        ("2", "1,0,9,9", "bad box"),
        ("2", "1,2", "Bbox parsing error"),
        ("3", "?", "File not found"),
    ]
    cases += [(None, "0,0,9,9", "File not found")]
    cases += [("../up", f"0,{n},{n % 7 + 1},99", None) for n in range(60)] + [
        ("../up", "1,0,9,9", "bad box")
    ]
    manifest_rows = [
        (n * 10**12, video_id, box, None, None, None)
        for n, (video_id, box, _) in enumerate(cases)
    ]
    video_rows = [
        (video_id, timestamp_at(0), b"video")
        for video_id in ("00001", "00002", "../up", "other")
    ]
    tables = TableCollection(
        spark,
        write_collection(tmp_path, manifest_rows=manifest_rows, videos=video_rows),
    )
    command = ExternalCommand(
        [
            "sh",
            "-c",
            SCRIPT,
            "sh",
            "{input}",
            "{output}",
            "{x1}",
            "{width}",
            f"{tmp_path}/survived",
        ],
        2,
    )
    version = transcode_videos(
        tables["manifest_rows"], tables["videos"], command, output, run=3
    )

    expected = [
        (n * 10**12, not error, error, None if error else 7)
        for n, (_, _, error) in enumerate(cases)
    ]
    assert_same_rows(
        version.table("outcomes").select("row_no", "ok", "error", "n_bytes"), expected
    )
    output_files = {
        file.name: file.read_bytes()
        for file in to_local_path(version.path("processed_videos")).iterdir()
    }
    assert output_files == {"00001.mp4": b"video 9", "..%2Fup.mp4": b"video 4"}
    log_df = version.table("transcode_log")
    assert log_df.dtypes == tables["transcode_log"].dtypes and log_df.select(
        "attempt_id"
    ).distinct().count() == len(cases)
    assert (
        version.report["n_succeeded"],
        version.report["n_faulty"],
        version.report["n_tool_missing"],
    ) == (61, 10, 0)

    missing_tool_report = transcode_videos(
        tables["manifest_rows"],
        tables["videos"],
        ExternalCommand(["no-such-program"]),
        output,
    ).report
    assert (
        missing_tool_report["n_succeeded"],
        missing_tool_report["n_faulty"],
        missing_tool_report["n_tool_missing"],
    ) == (0, 3, 68)
    time.sleep(1)
    assert not (tmp_path / "survived").exists()


@pytest.mark.parametrize("n_lines", [10_000, 100_000])
def test_long_stderr_is_preserved_in_full(tmp_path, n_lines):
    with pytest.raises(ExternalCommandError) as exc_info:
        ExternalCommand(["sh", "-c", f"seq {n_lines} >&2; exit 1"]).transcode(
            b"video", [0, 0, 1, 1], str(tmp_path)
        )
    error = str(exc_info.value)
    files = list(tmp_path.iterdir())
    full_stderr = files[0].read_text() if files else error
    assert full_stderr.split() == [
        str(n + 1) for n in range(n_lines)
    ] and error.endswith(f"\n{n_lines}")
    assert [str(file) in error for file in files] == [True] * (n_lines == 100_000)


def run_transcode_script(spark, tmp_path, script, n_videos, time_limit):
    """Run ``script`` once per video in a single task. Return the errors and the entries it logged to the file ``$1``."""
    command = ExternalCommand(
        ["sh", "-c", script, "sh", f"{tmp_path}/notes"], time_limit
    )

    def try_transcode(_):
        try:
            command.transcode(b"video", [0, 0, 1, 1], str(tmp_path))
        except ExternalCommandError as exc:
            yield {"error": str(exc)}

    errors = map_records(
        spark.range(n_videos, numPartitions=1), try_transcode, "error string", at_once=4
    ).collect()
    return [row.error for row in errors], (tmp_path / "notes").read_text().split()


@pytest.mark.skipif(
    sys.platform != "linux", reason="Stalled programs are recognized in /proc."
)
def test_stalled_processes_time_out_concurrently(spark, tmp_path):
    errors, start_times = run_transcode_script(
        spark, tmp_path, 'date +%s >> "$1"; sleep 60', 3, time_limit=8
    )
    assert (
        errors == ["Processing timeout"] * 3
        and int(start_times[-1]) - int(start_times[0]) < 8
    )


def test_cpu_bound_processes_run_sequentially_within_a_task(spark, tmp_path):
    errors, events = run_transcode_script(
        spark, tmp_path, 'echo start >> "$1"; timeout 1 yes; echo end >> "$1"', 5, 4
    )
    assert errors == [EMPTY_OUTPUT_ERROR] * 5 and events == ["start", "end"] * 5
