"""Test scaled sketches: exactness at scale 1, merging, and texts of very different lengths."""

import random

import pytest

from paireval.llm import sketches
from paireval.operators.basics import local_frame, project
from tests.comparing import collect_rows
from tests.llm.corpora import (
    document,
    replace_random_words,
    create_df_with_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def test_sketch_at_scale_one_contains_every_shingle_of_edge_case_texts(spark):
    rows = make_edge_case_documents()
    fingerprints_df = sketches.fingerprint_documents(
        create_df_with_conflicting_columns(spark, rows), scale=1
    )
    actual = collect_rows(fingerprints_df)
    for row, result in zip(rows, actual, strict=True):
        words = split_words((row["text"] or "").lower())
        shingles = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {
            ()
        }
        assert (result["doc_id"], len(result["sketch"])) == (
            row["doc_id"],
            len(shingles),
        )
        assert result["fingerprint"][16:] == "".join(
            f"{h:016x}" for h in sorted(result["sketch"])
        )
    assert (
        actual[4]["fingerprint"] == actual[5]["fingerprint"] != actual[3]["fingerprint"]
    )


def test_sketch_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    sketches.fingerprint_documents(
        create_df_with_conflicting_columns(spark, make_edge_case_documents()).coalesce(
            1
        )
    ).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_sketch_downsampling_merging_and_containment_estimates(spark):
    rng = random.Random(8)
    book = generate_text(rng, 20_000)
    excerpt = " ".join(book.split()[19_000:])
    texts = {
        "book": book,
        "excerpt": excerpt,
        "half": f"{excerpt} {generate_text(rng, 1_000)}",
        "none": "",
    }
    texts_df = local_frame(
        spark, [texts], ", ".join(f"{name} STRING" for name in texts)
    )
    sketch_exprs = {name: sketches.sketch_expr(name) for name in texts}
    result = project(
        project(texts_df, whole=sketches.sketch_expr("book", scale=1), **sketch_exprs),
        share_kept="size(book) / size(whole)",
        thins=f"{sketches.downsample_sketch('whole', sketches.SCALE)} = book",
        merges=f"{sketches.merge_sketches('excerpt', 'book')} = book",
        excerpt_in_book=sketches.containment("excerpt", "book"),
        book_in_excerpt=sketches.containment("book", "excerpt"),
        half_in_book=sketches.containment("half", "book"),
        none_in_book=sketches.containment("none", "book"),
        none_in_none=sketches.containment("none", "none"),
    ).first()
    assert result.thins and result.merges
    assert result.share_kept == pytest.approx(1 / sketches.SCALE, abs=0.01)
    assert (result.excerpt_in_book, result.none_in_book, result.none_in_none) == (
        1,
        0,
        0,
    )
    assert result.book_in_excerpt == pytest.approx(0.05, abs=0.02)
    assert result.half_in_book == pytest.approx(0.5, abs=0.1)


def test_similarity_equals_containment_at_scale_one_and_approximates_it_otherwise(
    spark,
):
    def extract_shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    rng = random.Random(7)
    texts = [generate_text(rng, 3_000) for _ in range(6)]
    pairs = [
        {"a": text, "b": replace_random_words(rng, text, 150 * n)[:9_000]}
        for n, text in enumerate(texts)
    ]
    expected = [
        len(extract_shingles(p["a"]) & extract_shingles(p["b"]))
        / len(extract_shingles(p["a"]))
        for p in pairs
    ]
    pairs_df = local_frame(spark, pairs, "a STRING, b STRING")
    for scale, tolerance in ((1, 1e-12), (sketches.SCALE, 0.07)):
        fingerprints_df = project(
            pairs_df, **{side: sketches.fingerprint_expr(side, scale) for side in "ab"}
        )
        actual = project(
            fingerprints_df, likeness=sketches.likeness("a", "b")
        ).collect()
        assert [row.likeness for row in actual] == pytest.approx(
            expected, abs=tolerance
        )


def test_texts_with_empty_sketches_match_only_if_words_are_equal(spark):
    pairs = [("a", "b"), ("a b", "b a"), ("a", ""), ("A\tb", "a b"), (" ", None)]
    pairs_df = spark.createDataFrame(pairs, "a STRING, b STRING")
    fingerprints_df = project(
        pairs_df,
        **{side: sketches.fingerprint_expr(side, scale=10**9) for side in "ab"},
    )
    actual = fingerprints_df.selectExpr(
        "size(a.sketch)", sketches.likeness("a", "b")
    ).collect()
    assert actual == [(0, 0), (0, 0), (0, 0), (0, 1), (0, 1)]


def test_corpus_containment_detects_text_split_across_documents(spark):
    rng = random.Random(9)
    first, second, unseen = (generate_text(rng, 600) for _ in range(3))
    corpus = [
        document(1, first),
        document(2, second),
        document(3, second),
        document(4, None),
    ]
    queries = [
        document(10, f"{first} {second}"),
        document(11, unseen),
        document(12, None),
    ]
    corpus, queries = (
        sketches.fingerprint_documents(create_df_with_conflicting_columns(spark, rows))
        for rows in (corpus, queries)
    )
    containment_by_id = dict(sketches.containment_in_corpus(queries, corpus).collect())
    assert containment_by_id == {10: pytest.approx(1, abs=0.03), 11: 0, 12: 0}
