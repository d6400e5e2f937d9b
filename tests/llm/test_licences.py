"""Test the suffix automaton against brute force, and licence detection on edge-case texts."""

import random

from paireval.llm import jobs
from paireval.llm.licence_texts import FAMILIES, NOTICES, Template
from paireval.llm.licences import find_licences
from paireval.llm.suffix_automaton import Match, SuffixAutomaton
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    document,
    replace_random_words,
    create_df_with_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def find_maximal_matches(text, sequences, min_lengths):
    for start in range(len(text)):
        for sequence_idx, sequence in enumerate(sequences):
            for offset in range(len(sequence)):
                is_equal = [a == b for a, b in zip(text[start:], sequence[offset:])]
                length = [*is_equal, False].index(False)
                extends_left = (
                    start and offset and text[start - 1] == sequence[offset - 1]
                )
                if length >= min_lengths[sequence_idx] and not extends_left:
                    yield Match(start, length, sequence_idx, offset)


def test_suffix_automaton_matches_brute_force():
    rng = random.Random(17)
    for _ in range(200):
        sequences = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(4)]
        min_lengths = [rng.randint(1, 4) for _ in sequences]
        text = rng.choices(range(4), [5, 5, 5, 1], k=40)
        actual = SuffixAutomaton(sequences, min_lengths).matches(enumerate(text))
        assert actual == sorted(find_maximal_matches(text, sequences, min_lengths))


def test_scan_licences_reports_every_licence_family_mention(spark, tmp_path):
    rng = random.Random(18)
    fragments = [
        "GNU General",
        "public_license",
        "Apache",
        "LICENSE",
        "cc",
        "CC-BY",
        "by",
        "MIT",
        "é",
    ]
    texts = [rng.choice(" \n,/").join(rng.choices(fragments, k=30)) for _ in range(80)]
    texts += [
        "ends in cc",
        "by starts",
        "mit licensed",
        "mit\u00a0license",
        "cc by cc by",
    ]
    texts += [f"{generate_text(rng, 200_000)} (MIT license)"]
    rows = [*map(document, range(len(texts)), texts), *make_edge_case_documents()]
    create_df_with_conflicting_columns(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def build_expected_row(row):
        words = split_words(row["text"], WORD_PATTERN)
        mentions = [
            (start, label)
            for label, phrase in (
                (label, split_words(text)) for label, _, text in FAMILIES
            )
            for start, word in enumerate(words)
            if word == phrase[0] and words[start : start + len(phrase)] == phrase
        ]
        return {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_base": len(mentions),
            "first_word": min((start for start, _ in mentions), default=None),
            "last_word": max((start for start, _ in mentions), default=None),
            "base_labels": ",".join(sorted({label for _, label in mentions})),
        }

    result_df = jobs.scan_licences(spark, tmp_path)
    assert_same_rows(result_df.drop("labels", "score"), map(build_expected_row, rows))
    for row in collect_rows(result_df):
        assert (row["labels"], row["score"]) == (row["base_labels"], row["n_base"] > 0)


def test_notice_matching_tolerates_edits_and_distinguishes_similar_licences(spark):
    rng = random.Random(19)
    mit = NOTICE_TEXT_BY_LABEL["mit"].split()
    isc = NOTICE_TEXT_BY_LABEL["isc"].split()
    cases = [
        (
            f"{generate_text(rng, 50)} {' # '.join(isc)} {generate_text(rng, 50)} {' '.join(isc)}",
            ["isc"],
        ),
        (replace_random_words(rng, NOTICE_TEXT_BY_LABEL["mit"], 5), ["mit"]),
        (" ".join([*mit[:30], generate_text(rng, 10), *mit[30:60]]), ["mit"]),
        (" ".join([*mit[:30], generate_text(rng, 100), *mit[30:60]]), []),
        (" ".join([*mit[60:], *mit[30:60], *mit[:30]]), []),
        (NOTICE_TEXT_BY_LABEL["bsd-2-clause"], ["bsd-2-clause"]),
        (NOTICE_TEXT_BY_LABEL["bsd-3-clause"], ["bsd-3-clause"]),
        (NOTICE_TEXT_BY_LABEL["lgpl"], ["lgpl"]),
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"]),
    ]
    rows = [document(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    actual = collect_rows(
        find_licences(create_df_with_conflicting_columns(spark, rows))
    )
    assert [row["labels"] for row in actual] == [labels for _, labels in cases]
    n_words = len(split_words(NOTICE_TEXT_BY_LABEL["isc"], WORD_PATTERN))
    spans = [
        (span["start"], span["stop"], span["coverage"]) for span in actual[0]["spans"]
    ]
    assert spans == [(50, 50 + n_words, 1), (100 + n_words, 100 + 2 * n_words, 1)]
    assert 0.8 < actual[1]["score"] < 1


def test_supports_custom_single_word_templates(spark):
    rows = [document(1, "It is (Copyleft)."), document(2, "copy left")]
    result_df = find_licences(
        create_df_with_conflicting_columns(spark, rows),
        [Template("own", "variant", "copyleft")],
    )
    assert [row["labels"] for row in collect_rows(result_df)] == [["own"], []]
