"""End-to-end tests for the corpus pipeline, including task retries and empty tables."""

import pytest

import corpus_pipeline
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import to_sorted_rows
from tests.test_retries import with_flaky_tasks
from timepoint.llm import queries
from timepoint.llm.spread import checkpoint_step
from timepoint.workspace import create_small_df


def test_each_stage_drops_expected_documents(spark, tmp_path):
    passage = prose(0, 60)
    texts = {
        n: prose(n, 150) if n <= 60 else prose(n, 150).upper().replace(" ", "!! ")
        for n in range(1, 91)
    }
    texts |= {100: None, 101: " ", 110: texts[1], 111: texts[2] + " more", 120: passage}
    texts |= {
        121: f"{prose(121, 99)}.{passage}",
        122: f"{passage},{prose(122, 99)}",
        130: prose(130, 150, "←↑→↓↔↕"),
    }
    rows = [
        (n, text, "en" if n % 9 else None, None, None)
        for n, text in [*texts.items(), (3, texts[3])]
    ]
    docs = with_conflicting_columns(
        create_small_df(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
    )
    labels = [(n, int(n <= 60)) for n in range(1, 91, 2)] + [(130, 1)]
    create_small_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    dropped_ids_by_stage = [{*range(61, 91), 100, 101}, {130}, {110, 111}, {120}]
    columns = docs.columns
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = checkpoint_step(stage(spark, docs.coalesce(2), str(tmp_path)))
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        assert docs.columns == columns and {
            row.doc_id for row in docs.collect()
        } == set(texts)
    texts |= {121: f"{prose(121, 99)}.", 122: f",{prose(122, 99)}"}
    assert to_sorted_rows(docs.select("doc_id", "text", "n_chars")) == [
        (n, t, len(t)) for n, t in sorted(texts.items())
    ]
    token_counts = (
        corpus_pipeline.pack(spark, docs, str(tmp_path))
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert {doc_id for doc_id, total, packed in token_counts if total == packed} == set(
        texts
    )


def test_task_retries_do_not_duplicate_rows_or_lose_tokens(spark):
    texts = [prose(n, 50) + prose(0, 50) * (n % 2) for n in range(1, 13)]
    docs = create_small_df(spark, list(enumerate(texts)), "doc_id long, text string")
    spark.sparkContext.setLogLevel("OFF")
    try:
        for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.pack):
            retried_df, baseline_df = (
                stage(spark, df, "")
                for df in (with_flaky_tasks(docs), docs.coalesce(1))
            )
            assert to_sorted_rows(retried_df.drop("sequence_id")) == to_sorted_rows(
                baseline_df.drop("sequence_id")
            )
    finally:
        spark.sparkContext.setLogLevel("ERROR")
    assert to_sorted_rows(retried_df.select("sequence_id")) == to_sorted_rows(
        baseline_df.select("sequence_id")
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "embeddings"):
        queries.read(spark, sample_dir, name).limit(0).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.document_licenses,
        queries.near_duplicate_vectors,
        queries.best_inner_products,
        queries.token_round_trip,
        queries.tokens_per_line,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.usefixtures("spark")
def test_cli_runs_all_stages_on_empty_corpus(empty_corpus, tmp_path):
    corpus_pipeline.main([empty_corpus, str(tmp_path / "sequences")])
    assert [path.name for path in tmp_path.glob("sequences/[!.]*")] == ["_SUCCESS"]
