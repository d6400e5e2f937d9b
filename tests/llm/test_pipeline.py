"""Test each corpus pipeline stage on clean, edge-case and empty input."""

import random
from collections import Counter
from functools import partial

import corpus_pipeline
from paireval.operators.basics import run_concurrently
from tests.comparing import collect_rows
from tests.llm.corpora import (
    LABELS_SCHEMA,
    document,
    replace_random_words,
    create_df_with_conflicting_columns,
    make_labelled_corpus,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out):
    rng = random.Random(21)
    rows, labels = make_labelled_corpus(600)
    original = generate_text(rng, 110)
    duplicates = [
        original,
        original,
        replace_random_words(rng, original, 1),
        replace_random_words(rng, original, 1),
    ]
    rows += map(document, range(700, 704), duplicates)
    documents_df = create_df_with_conflicting_columns(spark, rows)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df_with_conflicting_columns(
        spark, labels[:400], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")

    pieces = collect_rows(corpus_pipeline.run(spark, tmp_path, out_dir=out))
    ids_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{out}/{name}")
        assert stage_df.dtypes == documents_df.dtypes
        ids_by_stage[name] = Counter(
            row.doc_id for row in stage_df.select("doc_id").collect()
        )

    high_quality_labels = [label for label in labels if label["quality"]]
    clean_ids = [label["doc_id"] for label in high_quality_labels if not label["toxic"]]
    assert ids_by_stage["quality"] == Counter(
        [*(label["doc_id"] for label in high_quality_labels), *range(700, 704)]
    )
    assert ids_by_stage["toxicity"] == Counter([*clean_ids, *range(700, 704)])
    assert ids_by_stage["near_duplicates"] == Counter([*clean_ids, 700])
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["near_duplicates"])
        and max(ids_by_stage["mixing"].values()) > 1
    )

    word_counts = {row["doc_id"]: len(split_words(row["text"])) for row in rows}
    assert Counter(piece["doc_id"] for piece in pieces) == ids_by_stage["mixing"]
    truncated_by_source = Counter(
        piece["source"]
        for piece in pieces
        if piece["n_words"] != word_counts[piece["doc_id"]]
    )
    assert max(truncated_by_source.values()) == 1
    assert sum(p["n_words"] for p in pieces) == sum(
        map(word_counts.get, ids_by_stage["near_duplicates"])
    )
    assert len({(piece["bin_id"], piece["doc_id"]) for piece in pieces}) == len(pieces)
    words_by_source = {
        s: sum(p["n_words"] for p in pieces if p["source"] == s)
        for s in ("books", "web")
    }
    assert 2.49 < words_by_source["books"] / words_by_source["web"] < 2.51


def test_every_stage_handles_edge_case_and_empty_input(spark, tmp_path):
    create_df_with_conflicting_columns(spark, [], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    edge_case_rows = make_edge_case_documents()

    def run_stages(rows):
        def run_stage(stage):
            return collect_rows(
                stage(spark, create_df_with_conflicting_columns(spark, rows), tmp_path)
            )

        return run_concurrently(
            spark, *(partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES)
        )

    assert run_stages([]) == [[]] * len(corpus_pipeline.STAGES)
    high_quality, non_toxic, deduplicated, mixed, pieces = run_stages(edge_case_rows)
    assert len(high_quality) == len(non_toxic) == len(edge_case_rows)
    # Deduplication drops one exact duplicate and one of the two variants of "one two three".
    assert len(deduplicated) == len(edge_case_rows) - 2
    assert mixed and all(split_words(row["text"]) for row in mixed)
    assert sum(p["n_words"] for p in pieces) == sum(
        len(split_words(row["text"])) for row in edge_case_rows
    )


def test_trained_filters_handle_edge_cases_and_treat_duplicates_consistently(
    spark, tmp_path
):
    rows, labels = make_labelled_corpus(300)
    edge_case_rows = make_edge_case_documents()
    labels += [
        {"doc_id": row["doc_id"], "quality": None, "toxic": 0} for row in edge_case_rows
    ]
    create_df_with_conflicting_columns(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df = create_df_with_conflicting_columns(spark, rows + edge_case_rows)
    edge_case_counts = Counter(tuple(row.values()) for row in edge_case_rows)
    for stage in (corpus_pipeline.keep_good_quality, corpus_pipeline.drop_toxic):
        filtered_df = stage(spark, documents_df, tmp_path)
        counts = Counter(map(tuple, filtered_df.select(*rows[0]).collect()))
        assert filtered_df.dtypes == documents_df.dtypes and 200 < counts.total() < 300
        assert all(counts[row] in (0, n) for row, n in edge_case_counts.items())
    assert edge_case_counts <= counts
