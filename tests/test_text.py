"""Test text functions against Python's Unicode handling and encoding against a reference tokenizer."""

import random
import unicodedata

import pytest

from paireval.functions import text
from paireval.functions.labels import class_from_label_map
from paireval.functions.literals import literal
from paireval.operators.basics import local_frame, project
from paireval.operators.text import truncate_to_budget
from paireval.plans import datasets
from paireval.settings import ScriptRule
from tests.comparing import assert_same_rows, query, collect_rows
from tests.odd_tables import EDGE_CASE_TEXTS, WHITESPACE_CHARS, read_rows, write_tables

COMBINING_MARKS = "\u0b3c\u0b3e\u0b4d\u0b56\u0b47\u0b57\u0323\u0301"
LETTERS = (
    "\u0b15\u0b21\u0b5c\u0b5deE\xe9\u212b\ufb01\u1100\u1161\u0958\U0001d4b3\U0002f800"
)
OTHER_CHARS = "\u180e\u200b\u200c\u200d\ufeff\x00\u0b671.\U0001f642"


def evaluate(spark, texts, **expressions):
    df = local_frame(spark, [{"t": value} for value in texts], "t STRING")
    return collect_rows(project(df, "t", **expressions))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    alphabet = [*COMBINING_MARKS, *LETTERS, *OTHER_CHARS, *WHITESPACE_CHARS]
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)
    ]


def test_normalisation_splitting_and_trimming_match_python(spark, texts):
    rows = evaluate(
        spark,
        texts,
        once=text.normalise_text("t"),
        twice=text.normalise_text(text.normalise_text("t")),
        words=text.words("t"),
        trimmed=text.trimmed("t"),
        blank=text.is_blank("t"),
    )
    for row in rows:
        raw = row["t"] or ""
        assert (
            row["once"]
            == row["twice"]
            == " ".join(unicodedata.normalize("NFC", raw).split())
        )
        assert row["words"] == raw.split()
        assert row["trimmed"] == (row["t"] and raw.strip())
        assert row["blank"] == (row["once"] == "")


@pytest.mark.parametrize(
    "first, last", [(0x0B00, 0x0B7F), (0, 0x7F), (0x1D400, 0x1D7FF)]
)
def test_script_ratio_supports_any_unicode_block(spark, texts, first, last):
    for row in evaluate(
        spark, texts, ratio=text.script_ratio("t", ScriptRule(first, last))
    ):
        letters = [
            ord(character) for character in row["t"] or "" if character.isalpha()
        ]
        assert row["ratio"] == sum(first <= code <= last for code in letters) / max(
            len(letters), 1
        )


def test_digest_avoids_concatenation_collisions(spark):
    pairs = [
        "'a:1:b', ''",
        "'a', 'b:0:'",
        "'ab', ''",
        "'a', 'b'",
        "'b', 'a'",
        "'', 'ab'",
    ]
    digests = (
        spark.range(1)
        .selectExpr(*(text.digest(*pair.split(", ")) for pair in pairs))
        .first()
    )
    assert len(set(map(bytes, digests))) == len(pairs)


def test_sql_literal_round_trips_edge_case_texts(spark):
    texts = EDGE_CASE_TEXTS[1:]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


@pytest.mark.parametrize(
    "label_map", ["[0]", '{"a": 3}', '{"a": "0"}', '{"a": true}', "{"]
)
def test_rejects_invalid_label_map(label_map):
    with pytest.raises(ValueError):
        class_from_label_map("label", label_map)


def truncate_pair(first, second, budget):
    if len(first) + len(second) <= budget:
        return first, second
    if len(first) > len(second):
        return truncate_pair(second, first, budget)[::-1]
    first = first[: budget // 2]
    return first, second[: budget - len(first)]


@pytest.mark.parametrize("budget", [6, 7])
def test_truncates_longer_sequence_first(spark, budget):
    pairs = [
        {"a": list(range(a)), "b": list(range(b))} for a in range(10) for b in range(10)
    ]
    result_df = truncate_to_budget(
        local_frame(spark, pairs, "a ARRAY<INT>, b ARRAY<INT>"), "a", "b", budget
    )
    assert_same_rows(
        result_df,
        [dict(zip("ab", truncate_pair(*pair.values(), budget))) for pair in pairs],
    )


def compute_expected_encodings(data_dir):
    models = pytest.importorskip("tokenizers.models")
    ids = {
        row["piece"]: row["token_id"] for row in read_rows(data_dir, "subword_vocab")
    }
    vocab = {piece: index for index, piece in enumerate(ids)}
    tokenizer = models.WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=100)

    def encode_words(words):
        return [
            ids[token.value] for word in words for token in tokenizer.tokenize(word)
        ]

    for row in query(
        "SELECT split, pair_id, premise_words, hypothesis_words FROM examples", data_dir
    ):
        untruncated = encode_words(row["premise_words"]), encode_words(
            row["hypothesis_words"]
        )
        premise, hypothesis = truncate_pair(*untruncated, 125)
        yield {
            "split": row["split"],
            "pair_id": row["pair_id"],
            "token_ids": [
                ids["[CLS]"],
                *premise,
                ids["[SEP]"],
                *hypothesis,
                ids["[SEP]"],
            ],
            "first_segment": len(premise) + 2,
            "n_unknown": sum(untruncated, []).count(ids["[UNK]"]),
            "truncated": (premise, hypothesis) != untruncated,
        }


def test_encoding_matches_reference_wordpiece_tokenizer(spark, data_dir):
    assert_same_rows(
        datasets.encode_pairs(spark, data_dir), compute_expected_encodings(data_dir)
    )


def test_encoding_handles_long_words_and_literal_special_tokens(spark, tmp_path):
    words = ["a" * 100, "a" * 101, "[UNK] [SEP]", "##a", "aab", None]
    pairs = [
        {"pair_id": pair_id, "corpus": "c", "split": "test", "premise": word}
        for pair_id, word in enumerate(words)
    ]
    data_dir = write_tables(tmp_path, benchmark_pairs=pairs)
    assert_same_rows(
        datasets.encode_pairs(spark, data_dir), compute_expected_encodings(data_dir)
    )
