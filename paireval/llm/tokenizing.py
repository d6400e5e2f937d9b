"""Encoding many texts with a published tokenizer, a word at a time.

Most words of a corpus are repeats. So a text is cut before each space that follows a word, where
the usual sub-word tokenizers never merge, and only words that a worker has not met before reach
the tokenizer. The ids are those of the whole text. A tokenizer whose tokens span words needs
``by_word=False``.

A tokenizer holds the content of its file, so it can be broadcast and executors need no copy.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, compress, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from paireval.llm.texts import Ragged, to_binary_array, sizes_to_bounds, encode_utf8

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 1024
_LAZY_ATTRIBUTES = ("_model", "_merges")
_TOKEN_IDS_TYPE = pa.large_list(pa.int32())
_EMPTY_WORD_BATCH = pa.record_batch(
    {"word": pa.array([], pa.large_binary()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
)

_SPACE_MARKER = "\u2581"
# A run of white space may be one token, so no cut follows a byte that could be the end of any.
_WHITESPACE_CHARS = [_SPACE_MARKER, *filter(str.isspace, map(chr, range(0x3001)))]
_IS_WORD_END_BYTE = ~np.isin(
    np.arange(256), [blank.encode()[-1] for blank in _WHITESPACE_CHARS]
)
# A text is cut between two bytes if what the first ends and what the second follows share a bit.
_WORD, _LETTERS = 1, 2
_END_FLAGS_TABLE = bytes(
    _WORD * int(_IS_WORD_END_BYTE[n]) | _LETTERS * bytes([n]).isalpha()
    for n in range(256)
)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A file in a folder of tokenizers, by default the one that ``TOKENIZER_DIR`` names."""
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)


class Tokenizer(ABC):
    """A vocabulary and its rules. With ``leading_space`` it encodes a space and then the text."""

    def __init__(
        self,
        path: str | Path,
        *,
        leading_space: bool,
        by_word: bool,
        by_mark: bool = False,
    ) -> None:
        self.leading_space = leading_space
        self._gaps, marks = (" \n", ".,;:!?") if by_mark else (" ", "")
        signs = map(chr, range(256))
        self._follows = bytes(
            _WORD * (s in self._gaps) | _LETTERS * (s in marks) for s in signs
        )
        self._content = Path(path).read_bytes()
        self._by_word = by_word
        self._known = _EMPTY_WORD_BATCH

    def __getstate__(self) -> dict[str, Any]:
        """Only the file and the settings travel; each worker loads and remembers for itself."""
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in _LAZY_ATTRIBUTES
        }
        return {**settings, "_known": _EMPTY_WORD_BATCH}

    def encode(self, texts: pa.Array) -> Ragged:
        """The 32-bit ids of each text, without special tokens. A null or empty one has none."""
        words, bounds = self._words(texts)
        words = words.dictionary_encode()
        in_order = self._ids_of(words.dictionary).take(words.indices)
        return Ragged(in_order.values.to_numpy(), in_order.offsets.to_numpy()[bounds])

    def input_of(self, texts: pa.Array) -> list[bytes]:
        """The bytes that the tokens of each text stand for."""
        lead = b" " * self.leading_space
        return [text and lead + text for text in encode_utf8(texts)]

    @property
    @abstractmethod
    def token_bytes(self) -> pa.Array:
        """The bytes of every token, by id."""

    @abstractmethod
    def _encode(self, words: Sequence[str]) -> pa.Array:
        """The ids of each stretch of input."""

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, each with the space before it, and where each text's begin."""
        inputs = self.input_of(texts)
        joined = b"".join(inputs)
        bounds = sizes_to_bounds([*map(len, inputs)])
        data = np.frombuffer(joined, np.uint8)
        is_cut = np.zeros(len(data) + 1, bool)
        if self._by_word:
            ends = np.frombuffer(joined.translate(_END_FLAGS_TABLE), np.uint8)
            follows = np.frombuffer(joined.translate(self._follows), np.uint8)
            is_cut[1:-1] = ends[:-1] & follows[1:]
            is_cut[bounds - 1] = False
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        return to_binary_array(data, cuts), np.searchsorted(cuts, bounds)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of some distinct words, which are then remembered."""
        while self._known.nbytes > _REMEMBERED_BYTES:
            # Common words are met early, so it is the latest that make room.
            self._known = self._known.slice(0, len(self._known) * 3 // 4)
        # Looking the many known words up among the few given ones keeps the hash table small.
        given_as = pc.index_in(self._known["word"], words)
        rows = np.full(len(words), -1)
        rows[given_as.drop_null().to_numpy()] = np.flatnonzero(given_as.is_valid())
        new = words.filter(rows < 0)
        rows[rows < 0] = len(self._known) + np.arange(len(new))

        texts = (
            word.decode(errors="replace") for word in new.to_numpy(zero_copy_only=False)
        )
        if ids := list(map(self._encode, batched(texts, _WORDS_PER_CALL))):
            learnt = pa.record_batch({"word": new, "ids": pa.concat_arrays(ids)})
            self._known = pa.concat_batches([self._known, learnt])
        return self._known["ids"].take(rows)


class JsonTokenizer(Tokenizer):
    """A file of the ``tokenizers`` library.

    With ``special_as_text``, the name of a special token within a text is ordinary text.
    ``by_mark`` also cuts before a line break, and between a letter and a punctuation mark, which
    leaves far fewer distinct words. It suits a tokenizer that always splits in those places.
    """

    def __init__(
        self,
        path: str | Path,
        *,
        leading_space: bool = False,
        special_as_text: bool = False,
        by_word: bool = True,
        by_mark: bool = False,
    ) -> None:
        super().__init__(
            path, leading_space=leading_space, by_word=by_word, by_mark=by_mark
        )
        self._special_as_text = special_as_text

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The entries of a byte-level vocabulary, decoded.

        There a visible Latin-1 character stands for its own byte, and the characters from U+0100
        on stand for the other bytes in order.
        """
        hidden = (
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        )
        as_latin_1 = dict(enumerate(hidden, start=0x100))
        entries = (
            self._model.id_to_token(n) or ""
            for n in range(self._model.get_vocab_size())
        )
        decoded = [
            entry.translate(as_latin_1).encode("latin-1", "replace")
            for entry in entries
        ]
        return pa.array(decoded, pa.large_binary())

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_padding()
        model.no_truncation()
        model.encode_special_tokens = self._special_as_text
        return model

    def _encode(self, words: Sequence[str]) -> pa.Array:
        """A call costs as much as a word, so words go together wherever they cannot merge."""
        runs = [[words[0]]]
        for before, word in pairwise(words):
            if word[0] in self._gaps and not before[-1].isspace():
                runs[-1].append(word)
            else:
                runs.append([word])
        ids, firsts = [], []
        for run in runs:
            encoding = self._model.encode("".join(run), add_special_tokens=False)
            starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            firsts.append(
                len(ids)
                + np.searchsorted(starts, sizes_to_bounds([*map(len, run)])[:-1])
            )
            ids += encoding.ids
        bounds = np.concatenate([*firsts, [len(ids)]])
        return pa.LargeListArray.from_arrays(
            bounds, pa.array(ids, _TOKEN_IDS_TYPE.value_type)
        )


class WordEndTokenizer(JsonTokenizer):
    """A BPE file that lower-cases, drops white space and marks the last token of each word.

    Most of a tokenizer's time goes into normalising, splitting and tracking offsets. A word of
    ASCII letters needs none of that, so it goes straight to the merges.
    """

    def __init__(self, path: str | Path) -> None:
        super().__init__(path, by_mark=True)
        if not (suffix := getattr(self._model.model, "end_of_word_suffix", None)):
            raise ValueError(f"{path} does not mark the ends of words")
        entries = (
            self._model.id_to_token(n) or ""
            for n in range(self._model.get_vocab_size())
        )
        self._is_last = np.array([entry.endswith(suffix) for entry in entries])

    @cached_property
    def _merges(self) -> tokenizers.Tokenizer:
        merges = tokenizers.Tokenizer(self._model.model)
        merges.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
        return merges

    def _encode(self, words: Sequence[str]) -> pa.Array:
        bare = pc.ascii_ltrim(pa.array(words), self._gaps)
        is_plain = pc.ascii_is_alpha(bare).to_numpy(zero_copy_only=False)
        plain = " ".join(compress(words, is_plain.tolist())).lower()
        (encoding,) = self._merges.encode_batch_fast([plain], add_special_tokens=False)
        ids = np.array(encoding.ids, np.int32)
        bounds = np.append(0, np.flatnonzero(self._is_last[ids]) + 1)
        found = [pa.LargeListArray.from_arrays(bounds, ids)]
        if others := [words[n] for n in np.flatnonzero(~is_plain)]:
            found.append(super()._encode(others))
        return pa.concat_arrays(found).take(
            np.argsort(np.argsort(~is_plain, stable=True))
        )


class SentencePieceTokenizer(Tokenizer):
    """A SentencePiece model, which puts a space in front of a text by itself."""

    def __init__(self, path: str | Path, *, by_word: bool = True) -> None:
        super().__init__(path, leading_space=True, by_word=by_word)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The pieces in UTF-8, with U+2581 as a space and ``<0xHH>`` as that byte."""

        def bytes_of(piece_id: int) -> bytes:
            piece = self._model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
            return (
                bytes.fromhex(piece[3:-1])
                if self._model.is_byte(piece_id)
                else piece.encode()
            )

        return pa.array(
            map(bytes_of, range(self._model.get_piece_size())), pa.large_binary()
        )

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _encode(self, words: Sequence[str]) -> pa.Array:
        bare = [word.removeprefix(" ") for word in words]
        return pa.array(self._model.encode(bare, num_threads=1), _TOKEN_IDS_TYPE)
