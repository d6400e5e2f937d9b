"""Test that word-by-word encoding yields the same token ids as encoding whole texts."""

import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark import cloudpickle

from paireval.llm import tokenizing
from paireval.llm.tokenizing import (
    JsonTokenizer,
    SentencePieceTokenizer,
    WordEndTokenizer,
    get_tokenizer_path,
)
from tests.llm.corpora import make_edge_case_documents

TEXT_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0\u2003\u3000\u2581\u200b\u0301",
    *[" "] * 12,
    *"a É é 's 'll 12 3 ... ); Σ ΟΣ İ କି 中文 😀 word <s> <0x41> <|endoftext|> \x00".split(
        " "
    ),
]


def make_edge_case_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(4000)
    ]
    return [
        *random_texts,
        " ",
        "  ",
        "a ",
        " a",
        *(row["text"] for row in make_edge_case_documents()),
    ]


def load_reference_json_encoder(name, prefix="", special_as_text=False):
    model = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    model.encode_special_tokens = special_as_text
    return lambda text: (
        model.encode(prefix + text, add_special_tokens=False).ids if text else []
    )


def load_reference_sentencepiece_encoder():
    model = sentencepiece.SentencePieceProcessor(
        str(get_tokenizer_path("piece_bpe_32k.model"))
    )
    return lambda text: model.encode(text or "")


def encode_texts(tokenizer, texts):
    return [
        ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.string())).lists()
    ]


@pytest.mark.parametrize("by_word", [True, False])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("as_input", [True, False])
def test_json_tokenizer_matches_reference(name, as_input, by_word):
    options = {
        "leading_space": as_input,
        "special_as_text": as_input,
        "by_word": by_word,
    }
    texts = make_edge_case_texts()
    reference_encoder = load_reference_json_encoder(name, " " * as_input, as_input)
    assert encode_texts(JsonTokenizer(get_tokenizer_path(name), **options), texts) == [
        *map(reference_encoder, texts)
    ]


def test_sentencepiece_matches_reference_regardless_of_cache_state(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    tokenizer = SentencePieceTokenizer(get_tokenizer_path("piece_bpe_32k.model"))
    texts = make_edge_case_texts()
    expected = [*map(load_reference_sentencepiece_encoder(), texts)]
    assert encode_texts(tokenizer, texts) == encode_texts(tokenizer, texts) == expected
    assert (
        encode_texts(cloudpickle.loads(cloudpickle.dumps(tokenizer)), texts) == expected
    )
    assert encode_texts(tokenizer, []) == [] and encode_texts(
        tokenizer, [None, ""]
    ) == [[], []]


def test_requires_tokenizer_dir_env_var(monkeypatch):
    monkeypatch.delenv(tokenizing.TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        get_tokenizer_path("any.json")


def make_texts_with_markers():
    rng = random.Random(6)
    fragments = [
        *".,;:!?'\n\n\r\t  aZ7é\u0301\u037eΣİ\xa0",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(8000)
    )
    return [*make_edge_case_texts(), *random_texts]


@pytest.mark.parametrize(
    "texts", [make_texts_with_markers(), ["Only PLAIN\nwords"], ["é 12"], [None, ""]]
)
def test_word_end_tokenizer_matches_reference(texts):
    name = "word_bpe_49k.json"
    actual = WordEndTokenizer(get_tokenizer_path(name)).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual.lists()] == list(
        map(load_reference_json_encoder(name), texts)
    )


def test_word_end_tokenizer_rejects_vocabulary_without_end_of_word_suffix():
    with pytest.raises(ValueError, match="ends of words"):
        WordEndTokenizer(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_splitting_on_punctuation_and_newlines_preserves_token_ids(name):
    texts = make_texts_with_markers()
    actual = JsonTokenizer(get_tokenizer_path(name), by_mark=True).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in actual.lists()] == list(
        map(load_reference_json_encoder(name), texts)
    )
