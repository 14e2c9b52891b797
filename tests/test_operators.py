"""Tests for operators whose results cannot be expressed in SQL, plus worked examples of the business rules."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clipworks.functions.ids import pad_id
from clipworks.operators import labels, manifest, metrics, statistics, videos
from clipworks.operators.numbering import key_block, number_rows
from clipworks.queries import labels as label_queries
from clipworks.queries import manifests, reports
from clipworks.sources.tables import SCHEMAS, TableCollection
from tests import naive
from tests.support import assert_same_rows, read_rows


def test_pad_id_never_truncates(spark):
    ids_df = spark.createDataFrame(
        [("42",), ("00042",), ("123456",), ("",), (None,)], "video_id string"
    )
    assert [row[0] for row in ids_df.select(pad_id()).collect()] == [
        "00042",
        "00042",
        "123456",
        "00000",
        None,
    ]


@pytest.mark.parametrize(
    ("lines", "codes"),
    [
        ([(0, "a"), (1, "b"), (2, "a")], {"a": 2, "b": 1}),
        ([(0, "a"), (1, "b"), (0, "b")], {"b": 1}),
    ],
)
def test_gloss_to_code_handles_duplicate_vocabulary_entries(spark, lines, codes):
    vocabulary_df = spark.createDataFrame(
        [(n, *line) for n, line in enumerate(lines)], SCHEMAS["vocabulary"]
    )
    assert dict(manifest.build_gloss_to_code(vocabulary_df).collect()) == codes


def test_crop_window_adds_margin_and_clamps_to_frame(spark):
    instance_df = spark.sql(
        "SELECT 0 AS entry_no, 0 AS pos, 'v' AS video_id, array(10, 0, 163, 190) AS bbox"
    )
    header_df = spark.sql("SELECT 'v' AS video_id, 256 AS width, 192 AS height")
    assert videos.compute_crop_windows(instance_df, header_df).first()[3:] == (
        3,
        0,
        170,
        192,
        False,
    )


def test_batch_loss_overweights_partial_last_batch(spark):
    scored_df = spark.createDataFrame(
        [(0, 1.0, True)] * 8 + [(1, 10.0, False)],
        "batch int, loss double, correct boolean",
    )
    assert metrics.evaluate(scored_df).select("mean_loss", "batch_loss").first() == (
        2.0,
        5.5,
    )


def test_equal_class_sizes_fill_middle_bin_and_have_no_density(spark):
    sizes_df = spark.createDataFrame([(1, 4), (2, 4)], "class_id int, n_videos bigint")
    expected = [(n, 3.5 + n / 15, 3.5 + (n + 1) / 15, 2 * (n == 7)) for n in range(15)]
    assert_same_rows(statistics.class_size_histogram(sizes_df), expected)
    assert statistics.class_size_density(sizes_df).isEmpty()


@pytest.mark.parametrize("bits", [0, 5, 63])
def test_row_numbering_is_independent_of_block_size(spark, bits):
    rng = np.random.default_rng(bits)
    keys = sorted({*rng.integers(-500, 500, 300).tolist(), -(2**63), 2**63 - 1})
    rows = [(key % 3, key) for key in keys]
    preceding_keys = [
        [other for other in keys if other % 3 == group and other < key]
        for group, key in rows
    ]
    expected = [
        (*row, len(others), sum(other % 2 == 0 for other in others))
        for row, others in zip(rows, preceding_keys)
    ]
    df = spark.createDataFrame(rows, "part int, key bigint").repartition(5)
    counts = {"n_rows": F.lit(True), "n_even": F.col("key") % 2 == 0}
    assert_same_rows(
        number_rows(df, counts, ["key"], within=["part"], block=key_block("key", bits)),
        expected,
    )


def test_strict_label_checks_raise_on_raw_labels(spark, sample_dir):
    with pytest.raises(labels.LabelError, match="raw labels fail same_as_val"):
        label_queries.check_labels(spark, sample_dir, strict=True)


@pytest.mark.parametrize(
    ("train", "val", "test"),
    [
        ([1, 2], [1, 2], [1, 2]),
        ([0, 2], [0, 2], [0, 2]),
        ([0, 1], [0], [0, 1]),
        ([], [0], [0]),
    ],
)
def test_unaligned_labels_fail_validation(spark, train, val, test):
    rows = [
        (label, subset)
        for subset, class_ids in zip(labels.SUBSETS, (train, val, test))
        for label in class_ids
    ]
    with pytest.raises(labels.LabelError):
        labels.validate_label_alignment(
            spark.createDataFrame(rows, "class_id int, subset string")
        )


def test_label_alignment_is_idempotent(spark, sample_dir):
    aligned_df = label_queries.align_labels(spark, sample_dir).drop("old_class")
    realigned_df = labels.apply_mapping(aligned_df, labels.class_mapping(aligned_df))
    assert_same_rows(realigned_df.select(aligned_df.columns), aligned_df)


def test_each_epoch_is_an_uncorrelated_permutation(spark, sample_dir):
    train_index_df = TableCollection(spark, sample_dir)["clip_index"].where(
        "subset = 'train'"
    )
    shuffled = (
        manifests.shuffle_training_batches(spark, sample_dir).toArrow().to_pandas()
    )
    assert (shuffled["batch"] == shuffled["position"] // 8).all()
    positions = shuffled.pivot(index="video_id", columns="epoch", values="position")
    assert list(positions) == list(range(1, 21))
    assert all(
        sorted(positions[epoch]) == list(range(len(positions))) for epoch in positions
    )

    sort_keys = (
        train_index_df.selectExpr(
            "video_id", "video_id AS id", "row_no", "get(action, 0)"
        )
        .toArrow()
        .to_pandas()
    )
    assert len(sort_keys) == len(positions)
    correlations = (
        positions.join(sort_keys.set_index("video_id").rank()).corr().to_numpy()[:20]
    )
    assert np.abs(correlations - np.eye(20, 23)).max() < 0.1


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    rows_by_split = defaultdict(list)
    for row in read_rows(data_dir, "manifest_rows"):
        rows_by_split[row["split"]].append(
            (naive.pad_video_id(row["video_id"]), row["gloss"])
        )
    estimates = reports.approx_split_coverage(spark, data_dir).collect()
    assert {row["split"]: row.n_rows for row in estimates} == {
        split: len(rows) for split, rows in rows_by_split.items()
    }
    for row in estimates:
        for estimate, values in zip(row[2:], zip(*rows_by_split[row["split"]])):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_length_quantile_rank_error_is_within_one_percent(spark, data_dir):
    lengths_by_subset = defaultdict(list)
    for entry in read_rows(data_dir, "clip_index"):
        _, start, end = naive.parse_action(entry)
        if None not in (start, end) and end > start:
            lengths_by_subset[entry["subset"]].append(end - start)
    quantiles = reports.approx_clip_length_quantiles(spark, data_dir).collect()
    assert Counter(row.subset for row in quantiles) == dict.fromkeys(
        lengths_by_subset, 6
    )
    for subset, percent, n_clips, n_short, length in quantiles:
        lengths = np.array(lengths_by_subset[subset])
        assert (n_clips, n_short) == (
            len(lengths),
            (lengths < 32).sum(),
        ) and length in lengths
        assert (
            100 * (lengths < length).mean() <= percent + 1
            and 100 * (lengths <= length).mean() >= percent - 1
        )


def test_frequent_glosses_are_found_in_long_tailed_data(spark):
    gloss_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id) ELSE concat('g', int(sqrt(id % 1999))) END"
    df = spark.range(300_000, numPartitions=6).selectExpr(
        f"IF(id % 1001 = 0, NULL, {gloss_expr}) AS gloss"
    )
    counts = Counter(df.dropna().toArrow()["gloss"].to_pylist())
    total = counts.total()
    frequent = statistics.approx_frequent_glosses(df).collect()
    required, allowed = (
        {gloss for gloss, n in counts.items() if n >= support * total}
        for support in (0.01, 0.005)
    )
    assert len(required) > 10 and required <= {row.gloss for row in frequent} <= allowed
    assert all(
        row.n_total == total
        and abs(row.approx_rows - counts[row.gloss]) <= 0.005 * total
        for row in frequent
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.approx_frequent_glosses,
        reports.approx_split_coverage,
        reports.approx_clip_length_quantiles,
    ],
)
def test_approximate_reports_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
