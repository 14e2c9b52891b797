import os
import random
import string
from functools import partial

import numpy as np
import pytest

import corpus_pipeline
from clipworks import workspace
from clipworks.llm import language
from clipworks.llm.scratch import (
    ScratchSpace,
    broadcast_if_small,
    store,
    materialize_and_clean_up,
)
from clipworks.llm.stages import run_stages
from clipworks.sinks.versions import OutputFolder
from tests.llm.corpora import EDGE_CASE_ROWS, apply_random_edits, create_df
from tests.support import get_executed_plan, to_local_path, read_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def shared(tmp_path, monkeypatch):
    """Redirect the shared folder to a temporary directory isolated to this test."""
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "shared"))
    return tmp_path / "shared"


def test_each_stage_affects_only_its_target_documents(spark, sample_dir):
    words = np.array(
        " ".join(
            row["text"]
            for row in read_rows(sample_dir, "documents")
            if row["lang"] == "en"
        ).split()
    )
    words = words[np.char.isalpha(words)]
    clean = [
        " ".join(np.random.default_rng(seed).choice(words, 200)) for seed in range(6)
    ]
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    # The email address is synthetic.
    dirty = [
        apply_random_edits(clean[0], 1, 2),
        clean[1],
        f"{clean[4]} {benchmark_text}",
        f"{clean[5]} ann@mail.example",
        "12 34",
    ]
    rows = [
        (i, text, "en", "web", len(text)) for i, text in enumerate(clean[:4] + dirty)
    ]
    rows[2] = (2, clean[2], None, None, None)
    rows += [
        (9, "かな カナ", None, None, None),
        (10, "qzkfj wmvxp zzyxw hjklq", None, None, None),
    ]
    rows += [
        (*row, f"language {EDGE_CASE_ROWS.index(row)}", None, None)
        for row in EDGE_CASE_ROWS
    ]
    docs = create_df(
        spark,
        rows,
        DOCUMENTS_SCHEMA,
        language=1,
        spans=2,
        n_hit=3,
        document=4,
        length=5,
    )

    columns, remaining_ids, dropped_per_stage = (
        docs.columns,
        [row[0] for row in rows],
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, sample_dir))
        assert docs.columns == columns
        input_ids, remaining_ids = remaining_ids, [row.doc_id for row in docs.collect()]
        dropped_per_stage.append(
            {
                doc_id
                for doc_id in input_ids
                if input_ids.count(doc_id) > remaining_ids.count(doc_id)
            }
        )
    assert dropped_per_stage == [{8, 9, 10, -1, -2, -3, None}, {4, 5, -6}, {6}, set()]
    texts = {
        row.doc_id: (row.text, row.n_chars)
        for row in docs.filter("doc_id >= 0").collect()
    }
    assert texts == {
        i: (text, len(text))
        for i, text in [*enumerate(clean[:4]), (7, f"{clean[5]} <EMAIL>")]
    }
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(remaining_ids)


@pytest.mark.parametrize("max_features", [24, 400_000])
def test_language_filter_keeps_labelled_documents_for_any_vocabulary_size(
    spark, sample_dir, monkeypatch, max_features
):
    # Synthetic language without spaces: each sentence is a single token that occurs only once.
    letters = [chr(0x4E00 + i) for i in range(300)]
    rng = np.random.default_rng(0)
    unspaced = [
        "。".join(map("".join, rng.choice(letters, (5, 20)))) for _ in range(10)
    ]
    labelled = [
        ("The weather is nice", "en"),
        ("Das Wetter ist schön", "de"),
        *((text, "zh") for text in unspaced),
    ]
    rows = [
        (i, text, lang, None, None)
        for i, (text, lang) in enumerate([*labelled, ("かな カナ", None)])
    ]
    monkeypatch.setattr(
        language,
        "fit_languages",
        partial(language.fit_languages, max_features=max_features),
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), sample_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(labelled))
    )


@pytest.mark.parametrize("max_features", [24, 400_000])
def test_language_filter_drops_mislabelled_gibberish_its_duplicates_and_foreign_text(
    spark, sample_dir, monkeypatch, max_features
):
    # The gibberish, the Russian text and the German without spaces are synthetic.
    rng, clean = random.Random(0), [
        (row["text"], row["lang"]) for row in read_rows(sample_dir, "documents")
    ]
    clean = [
        (text.replace(" ", "") if lang == "de" else text, lang)
        for text, lang in clean
        if len(text) > 100
    ]
    gibberish = [
        "".join(rng.choices(string.ascii_lowercase + " " * 5, k=600)) for _ in range(20)
    ]
    mislabelled = [
        *gibberish,
        *gibberish[:1] * 3000,
        "Съешь же ещё этих мягких французских булок, да выпей чаю. " * 5,
    ]
    rows = [
        (i, text, lang, None, None)
        for i, (text, lang) in enumerate(
            [*clean, *((text, "en") for text in mislabelled)]
        )
    ]
    monkeypatch.setattr(
        language,
        "fit_languages",
        partial(language.fit_languages, max_features=max_features),
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_df(spark, rows, DOCUMENTS_SCHEMA), sample_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean))
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, sample_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_df(spark, [], DOCUMENTS_SCHEMA), sample_dir
        ).collect()
        == []
    )


def test_pipeline_packs_sample_sequences_and_cleans_up_intermediate_tables(
    spark, sample_dir, shared, output
):
    sequences = corpus_pipeline.run(spark, sample_dir, output).collect()
    assert shared.exists() and list(shared.glob("*/")) == []
    assert OutputFolder(spark, output).table("sequences").count() == len(sequences)
    lengths = [len(row.ids) // 4 for row in sequences]
    assert max(lengths) == 4096 and np.mean(lengths) > 0.98 * 4096
    assert (
        0.75
        < len({i for row in sequences for i in row.doc_ids})
        / len(read_rows(sample_dir, "documents"))
        < 0.95
    )


def test_broadcasts_only_tables_within_size_limit(spark):
    for limit, strategy in ((1 << 20, "BroadcastHashJoin"), (10, "SortMergeJoin")):
        assert strategy in get_executed_plan(
            spark.range(1000).join(broadcast_if_small(spark.range(50), limit), "id")
        )


def test_scratch_space_deletes_only_its_own_tables(spark):
    with ScratchSpace() as scratch:
        temp_df = scratch.store(spark.range(3))
        files = temp_df.inputFiles()
        stored_df = store(temp_df)
    assert files and not any(to_local_path(file).exists() for file in files)
    assert stored_df.count() == 3


def test_materialize_and_clean_up_keeps_only_the_result_table(spark, shared):
    result = materialize_and_clean_up(
        spark,
        lambda: materialize_and_clean_up(spark, lambda: store(spark.range(3))).filter(
            "id > 0"
        ),
    )
    assert result.count() == 2 and len(list(shared.glob("*/"))) == 1


def test_failed_run_resumes_from_last_checkpoint_unless_input_changed(
    spark, tmp_path, output
):
    def run_pipeline(fail_at=None):
        def run_stage(name, _, docs, __):
            started_stages.append(name)
            text_expr = f"IF(doc_id = 2 AND {name == fail_at}, raise_error('stopped'), text || '{name}') AS text"
            return docs.selectExpr("doc_id", text_expr)

        started_stages.clear()
        stages = [(name, partial(run_stage, name)) for name in "abc"]
        return sorted(
            row.text
            for row in run_stages(
                spark, stages, str(tmp_path), ["documents"], output
            ).collect()
        )

    started_stages = []
    expected = ["one abc", "two abc"]
    create_df(spark, [(1, "one "), (2, "two ")], partitions=1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for fail_at in "bc":
        pytest.raises(Exception, run_pipeline, fail_at).match("stopped")
    assert started_stages == ["b", "c"]
    assert (run_pipeline(), started_stages) == (expected, ["c"])
    pytest.raises(Exception, run_pipeline, "c").match("stopped")
    assert started_stages == ["a", "b", "c"]
    os.utime(next(tmp_path.glob("documents.parquet/*.parquet")), (0, 0))
    assert (run_pipeline(), started_stages) == (expected, ["a", "b", "c"])
