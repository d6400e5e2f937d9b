"""Test text checks and error analyses on hand-computed cases with ties, nulls and boundaries."""

import math

import pytest

from paireval.plans import datasets, results, scoring
from tests.odd_tables import START_TIME, write_tables
from tests.test_worked_examples import assert_df_rows, table

ODIA_LETTER_KA = "\u0b15"
# A precomposed letter and its NFC form: a base letter followed by a combining mark.
RRA, DDA_NUKTA = "\u0b5c", "\u0b21\u0b3c"


def of_corpus(columns, *rows):
    return [{**row, "corpus": "c"} for row in table(columns, *rows)]


def words(n, word=ODIA_LETTER_KA):
    return " ".join([word] * n)


@pytest.fixture(scope="module")
def texts_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("texts"),
        benchmark_pairs=of_corpus(
            "pair_id split premise hypothesis label",
            (5, "train", "a\u00a0\x1cb", "x", 0),
            (3, "train", "a b ", "x", 2),
            (9, "train", "a b", "x", None),
            (-7, "train", None, " \u3000", 7),
            (8, "train", "", None, None),
            (1, "test", "a b", "x", 0),
            (2, "test", "a\u241f", "b", 1),
            (4, "test", "a", "\u241fb", 1),
        ),
        native_pairs=of_corpus(
            "pair_id premise hypothesis label",
            (20, RRA, "NA", " Entailment"),
            (21, DDA_NUKTA, "NA", "entailment"),
            (22, "\u200b", ODIA_LETTER_KA * 2, "1.5"),
            (23, "12", "\t", None),
            (24, "12", "13", ""),
            (25, "12", "14", " +07.00"),
        ),
    )


def test_duplicate_pairs(spark, texts_dir):
    assert_df_rows(
        datasets.duplicate_pairs(spark, texts_dir),
        ("c", "train", 3, "a b\u241fx", 3, [0, 2], True),
        ("c", "train", -7, "\u241f", 2, [], False),
        ("c", "native_test", 20, f"{DDA_NUKTA}\u241fNA", 2, [0], False),
    )


def test_empty_text_rows(spark, texts_dir):
    assert_df_rows(
        datasets.empty_text_rows(spark, texts_dir),
        ("c", "train", -7, "null", "blank"),
        ("c", "train", 8, "blank", "null"),
        ("c", "native_test", 23, "ok", "blank"),
    )


def test_first_n_cap(spark, texts_dir):
    assert_df_rows(
        datasets.first_n_cap(spark, texts_dir, size=2),
        ("c", -7, 0, None, " \u3000", 7),
        ("c", 3, 1, "a b ", "x", 2),
    )
    all_rows_df = datasets.first_n_cap(spark, texts_dir).select("pair_id", "idx")
    assert_df_rows(all_rows_df, (-7, 0), (3, 1), (5, 2), (8, 3), (9, 4))


def test_label_spellings(spark, texts_dir):
    assert_df_rows(
        datasets.label_spellings(spark, texts_dir),
        (" Entailment", 1, 0, None, None),
        ("entailment", 1, 0, 0, None),
        ("1.5", 1, None, None, None),
        ("", 2, None, None, None),
        (" +07.00", 1, None, None, 7),
    )


def test_normalise_text(spark, texts_dir):
    assert_df_rows(
        datasets.normalise_text(spark, texts_dir).where(
            "pair_id IN (5, 8, 9, 20, 21, 22)"
        ),
        ("train", 5, "a b", "x", True),
        ("train", 8, "", "", True),
        ("train", 9, "a b", "x", False),
        ("native_test", 20, DDA_NUKTA, "NA", True),
        ("native_test", 21, DDA_NUKTA, "NA", False),
        ("native_test", 22, "\u200b", ODIA_LETTER_KA * 2, False),
    )


def test_script_block_profile(spark, texts_dir):
    assert_df_rows(
        datasets.script_block_profile(spark, texts_dir),
        ("c", "train", 0, 9, 1.0, True),
        ("c", "test", 0, 7, 1.0, True),
        ("c", "native_test", 0, 4, 0.5, True),
        ("c", "native_test", 2816, 4, 0.5, False),
    )


def test_truncate_pairs_and_token_budget_stats(spark, tmp_path):
    word_counts = [(64, 64), (65, 65), (200, 3), (0, 129)]
    rows = (
        (n, "test", words(a, "p") or None, words(b, "h\n"))
        for n, (a, b) in enumerate(word_counts)
    )
    pairs = of_corpus("pair_id split premise hypothesis", *rows)
    data_dir = write_tables(tmp_path, benchmark_pairs=pairs)
    assert_df_rows(
        datasets.truncate_pairs(spark, data_dir),
        ("test", 0, words(64, "p"), words(64, "h"), 64, 64, False),
        ("test", 1, words(64, "p"), words(64, "h"), 65, 65, True),
        ("test", 2, words(125, "p"), "h h h", 200, 3, True),
        ("test", 3, "", words(128, "h"), 0, 129, True),
    )
    expected_stats = ("c", "test", 4, 82.25, 65.25, 203, 3, 0.75, 2 + 75 + 1)
    assert_df_rows(datasets.token_budget_stats(spark, data_dir), expected_stats)


def test_normalisation_effect(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        frozen_model=table(
            "word shared_weights novel_weights",
            (DDA_NUKTA, [0.0, 0.0, 0.0], [0.0, 1.0, 0.0]),
            ("no", [0.0, 0.0, 0.0], [0.0, 0.0, 2.0]),
        ),
        benchmark_pairs=of_corpus(
            "pair_id split hypothesis label",
            (1, "test", RRA, 1),
            (2, "test", f"{RRA} no", 2),
            (3, "test", "\u3000no\n", 1),
            (4, "test", None, 0),
            (5, "test", RRA, None),
            (6, "train", RRA, 1),
        ),
    )
    assert_df_rows(
        scoring.normalisation_effect(spark, data_dir),
        ("c", "test", 4, 2, 1, 50.0, 75.0),
    )


@pytest.fixture(scope="module")
def logits_dir(tmp_path_factory):
    """Write logits for three runs.

    Run 1 predicts class 0 for every labelled benchmark pair, run 2 has no correct
    predictions, and run 3 is scored at two steps.
    """
    logits = table(
        "run_id step split pair_id attempt logits",
        (1, 1, "test", 1, 1, [1, 1, 0]),
        (1, 1, "test", 2, 1, [2, 2, 0]),
        (1, 1, "test", 3, 2, [3, 0, 1]),
        (1, 1, "test", 3, 1, [0, 0, 5]),
        (1, 1, "test", 4, 1, [0, 1, 0]),
        (1, 1, "native_test", 10, 1, [1, 0, 0]),
        (1, 1, "native_test", 11, 1, [0, 1, 0]),
        (2, 1, "test", 1, 1, [0, 2, 0]),
        (2, 1, "test", 2, 2, [0, 1]),
        (2, 1, "test", 2, 1, [0, 1, 0]),
        (2, 1, "test", 3, 1, [3, 0, 1]),
        (3, 1, "test", 1, 1, [1, 0, 0]),
        (3, 1, "test", 1, 2, [1, 0, 0]),
        (3, 2, "test", 1, 1, [0, 0, 1]),
        (3, 2, "test", 2, 1, [0, 1, 0]),
        (3, 2, "test", 3, 1, None),
    )
    return write_tables(
        tmp_path_factory.mktemp("logits"),
        model_logits=[{**row, "scored_at": START_TIME} for row in [*logits, logits[0]]],
        benchmark_pairs=of_corpus(
            "pair_id split premise hypothesis label",
            (1, "test", ODIA_LETTER_KA, words(31), 0),
            (2, "test", ODIA_LETTER_KA, words(32), 1),
            (3, "test", None, words(129), 2),
            (4, "test", ODIA_LETTER_KA, ODIA_LETTER_KA, None),
        ),
        native_pairs=of_corpus(
            "pair_id premise hypothesis label genre",
            (10, ODIA_LETTER_KA * 9 + "a", ODIA_LETTER_KA, "entailment", " News"),
            (11, ODIA_LETTER_KA, words(127), "neutral", None),
        ),
        training_runs=of_corpus("run_id learning_rate", (1, None), (2, None), (3, 0.1)),
    )


def test_prediction_distribution(spark, logits_dir):
    result_df = results.prediction_distribution(spark, logits_dir)
    assert_df_rows(
        result_df.where("run_id <> 2 AND step = 1 AND split = 'test'").drop(
            "step", "split"
        ),
        (1, 0, 1, 3, 200 / 3, True),
        (1, 1, 1, 0, -100 / 3, True),
        (1, 2, 1, 0, -100 / 3, True),
        (3, 0, 1, 1, 0.0, False),
        (3, 1, 0, 0, 0.0, False),
        (3, 2, 0, 0, 0.0, False),
    )


def test_confident_errors(spark, logits_dir):
    expected = [
        (1, 1, "test", 1, 3, None, words(129), 2, 0, 2.0),
        (2, 1, "test", 1, 1, ODIA_LETTER_KA, words(31), 0, 1, 2.0),
        (3, 2, "test", 1, 1, ODIA_LETTER_KA, words(31), 0, 2, 1.0),
        (1, 1, "test", 2, 2, ODIA_LETTER_KA, words(32), 1, 0, 0.0),
        (2, 1, "test", 2, 3, None, words(129), 2, 0, 2.0),
    ]
    assert_df_rows(results.confident_errors(spark, logits_dir), *expected)
    assert_df_rows(results.confident_errors(spark, logits_dir, top=1), *expected[:3])


def test_always_wrong_pairs(spark, logits_dir):
    assert_df_rows(
        results.always_wrong_pairs(spark, logits_dir), ("c", "test", 3, 2, 0, 2, 2)
    )


def test_gap_by_class(spark, logits_dir):
    assert_df_rows(
        results.gap_by_class(spark, logits_dir),
        (1, 1, 0, 0.5, 1.0, -0.5, 100 / 3 - 50),
        (1, 1, 1, 0.0, 1.0, -1.0, -50.0),
        (1, 1, 2, 0.0, 0.0, 0.0, 0.0),
    )


def test_accuracy_by_slice(spark, logits_dir):
    assert_df_rows(
        results.accuracy_by_slice(spark, logits_dir)
        .where("run_id = 1")
        .drop("run_id", "step"),
        ("test", "length", "0-32", 1, 1, 100.0),
        ("test", "length", "33-64", 1, 0, 0.0),
        ("test", "length", "truncated", 1, 0, 0.0),
        ("test", "script", "pure", 2, 1, 50.0),
        ("test", "script", "mixed", 1, 0, 0.0),
        ("native_test", "length", "0-32", 1, 1, 100.0),
        ("native_test", "length", "65-128", 1, 1, 100.0),
        ("native_test", "script", "mixed", 1, 1, 100.0),
        ("native_test", "script", "pure", 1, 1, 100.0),
        ("native_test", "genre", "news", 1, 1, 100.0),
        ("native_test", "genre", "unknown", 1, 1, 100.0),
    )


def test_rescoring_consistency(spark, logits_dir):
    assert_df_rows(
        results.rescoring_consistency(spark, logits_dir),
        (1, 1, "test", 1, 1, 1, 4.0),
        (1, 1, "native_test", 0, 0, 0, None),
        (2, 1, "test", 0, 0, 0, None),
        (3, 1, "test", 1, 0, 0, 0.0),
        (3, 2, "test", 0, 0, 0, None),
    )


def test_run_to_run_variation(spark, logits_dir):
    assert_df_rows(
        results.run_to_run_variation(spark, logits_dir),
        (
            "test",
            1,
            "c",
            None,
            None,
            None,
            2,
            50 / 3,
            0.0,
            100 / 3,
            100 / 3 / math.sqrt(2),
        ),
        ("test", 3, "c", 0.1, None, None, 1, 50.0, 50.0, 50.0, None),
        ("native_test", 1, "c", None, None, None, 1, 100.0, 100.0, 100.0, None),
    )


def test_upsert_latest_logits(spark, logits_dir):
    result_df = results.upsert_latest_logits(spark, logits_dir).where(
        "pair_id IN (2, 3)"
    )
    assert_df_rows(
        result_df.drop("split", "scored_at"),
        (1, 1, 2, 1, [2.0, 2.0, 0.0], 0),
        (1, 1, 3, 2, [3.0, 0.0, 1.0], 0),
        (2, 1, 2, 2, [0.0, 1.0], None),
        (2, 1, 3, 1, [3.0, 0.0, 1.0], 0),
        (3, 2, 2, 1, [0.0, 1.0, 0.0], 1),
        (3, 2, 3, 1, None, None),
    )
