"""Licence detection by chaining suffix automaton matches into spans.

A single automaton is built from the words of all templates. Streaming a text through it yields
their common word sequences. Matches that occur in the same order in the text and in a template are
chained, so a notice is detected despite filled-in names, changed words or inserted comment markers.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paireval.llm.frames import arrow_schema
from paireval.llm.licence_texts import TEMPLATES, Template
from paireval.llm.suffix_automaton import Match, SuffixAutomaton
from paireval.llm.tables import select_id_and_text
from paireval.llm.texts import (
    Ragged,
    distinct,
    make_translation_table,
    hash_words,
    iter_slices,
)
from paireval.operators.basics import project

_PUNCTUATION_TRANSLATION = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_FINDINGS_SCHEMA = """doc_id BIGINT, n_words BIGINT, spans ARRAY<STRUCT<label STRING, kind STRING,
    start BIGINT, stop BIGINT, template_start BIGINT, template_stop BIGINT, coverage DOUBLE>>"""


class _MatchChain(NamedTuple):
    """An ordered chain of matches against one template, with the count of template words covered."""

    start: int
    stop: int
    template: int
    template_start: int
    template_stop: int
    covered: int


def find_licences(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find licence names and notices in each document.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Every
    occurrence of a name produces a span. For notices, matches of at least ``min_match`` words are
    chained across gaps of up to ``max_gap`` words, and a chain is reported if it covers at least
    ``min_coverage`` of the template.

    Returns one row per input row with doc_id, n_words, spans, labels (distinct and sorted) and
    score (the maximum coverage, or 0). Each span has label, kind, start and stop (zero-based word
    offsets, stop exclusive), template_start, template_stop and coverage.

    When notices overlap, only the best match is reported, with ties broken by template order. A
    null text has no words, and long texts are not truncated. Duplicate rows and rows with a null
    doc_id are preserved. Other columns are ignored, and empty input produces empty output.
    """
    scanner = _LicenceScanner(templates, min_match, max_gap, min_coverage)
    output_schema = arrow_schema(_FINDINGS_SCHEMA)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            words = hash_words(batch["text"], _PUNCTUATION_TRANSLATION)
            columns = dict(
                doc_id=batch["doc_id"],
                n_words=words.sizes(),
                spans=scanner.spans(words),
            )
            yield pa.record_batch(columns, schema=output_schema)

    return project(
        select_id_and_text(documents).mapInArrow(scan_batches, _FINDINGS_SCHEMA),
        "*",
        labels="sort_array(array_distinct(spans.label))",
        score="coalesce(array_max(spans.coverage), 0D)",
    )


class _LicenceScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        texts = pa.array([template.text for template in templates], pa.string())
        words = hash_words(texts, _PUNCTUATION_TRANSLATION)
        self._sizes = words.sizes().tolist()
        if min(self._sizes, default=0) < 1 or min_match < 2:
            raise ValueError(
                "A scan needs templates with words, and matches of two words or more"
            )
        self._templates = templates
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._vocabulary = distinct(words.values)
        sequences = Ragged(self._tokens(words.values), words.bounds).lists()
        self._pairs = distinct(
            np.concatenate([self._paired(tokens) for tokens in sequences])
        )
        self._lone_words = [tokens[0] for tokens in sequences if len(tokens) == 1]
        min_match_lengths = [
            min(size, min_match) if template.kind == "notice" else size
            for template, size in zip(templates, self._sizes)
        ]
        self._automaton = SuffixAutomaton(
            [tokens.tolist() for tokens in sequences], min_match_lengths
        )

    def spans(self, words: Ragged) -> list[list[dict]]:
        """Return the licence spans found in each text."""
        tokens = self._tokens(words.values)
        # Prefilter: a word outside every template bigram would only reset the automaton to its root.
        bigram_starts = np.flatnonzero(
            pc.is_in(self._paired(tokens), pa.array(self._pairs))
        )
        unigram_positions = np.flatnonzero(np.isin(tokens, self._lone_words))
        candidate_positions = distinct(
            np.concatenate([bigram_starts, bigram_starts + 1, unigram_positions])
        )
        positions_by_text = Ragged(
            candidate_positions, np.searchsorted(candidate_positions, words.bounds)
        ).lists()
        return [
            self._spans_of(
                self._automaton.matches(
                    zip((positions - offset).tolist(), tokens[positions].tolist())
                )
            )
            for offset, positions in zip(words.bounds, positions_by_text)
        ]

    def _tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to vocabulary ids, with one extra id for all out-of-vocabulary words."""
        token_ids = pc.index_in(hashes, pa.array(self._vocabulary))
        return token_ids.fill_null(len(self._vocabulary)).to_numpy().astype(np.int64)

    def _paired(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] * (len(self._vocabulary) + 1) + tokens[1:]

    def _spans_of(self, matches: Sequence[Match]) -> list[dict]:
        names, notices = [], []
        for chain in _build_match_chains(matches, self._max_gap):
            if self._templates[chain.template].kind != "notice":
                names.append(chain)
            elif self._coverage(chain) >= self._min_coverage:
                notices.append(chain)
        notices.sort(
            key=lambda chain: (-chain.covered * self._coverage(chain), chain.template)
        )
        spans = []
        for chain in sorted([*names, *_remove_overlaps(notices)]):
            label, kind, _ = self._templates[chain.template]
            metadata = dict(label=label, kind=kind, coverage=self._coverage(chain))
            spans.append(chain._asdict() | metadata)
        return spans

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]


def _build_match_chains(
    matches: Sequence[Match], max_gap: int
) -> Iterator[_MatchChain]:
    """For each match, yield the highest-coverage chain that ends with it."""
    active_chains: list[_MatchChain] = []
    for start, length, template, template_start in matches:
        stop = start + length
        template_stop = template_start + length
        best = _MatchChain(start, stop, template, template_start, template_stop, length)
        active_chains = [
            chain for chain in active_chains if start - chain.stop <= max_gap
        ]
        for chain in active_chains:
            gain = min(length, stop - chain.stop, template_stop - chain.template_stop)
            if (
                chain.template == template
                and gain > 0
                and chain.covered + gain > best.covered
            ):
                covered = chain.covered + gain
                best = chain._replace(
                    stop=stop, template_stop=template_stop, covered=covered
                )
        active_chains.append(best)
        yield best


def _remove_overlaps(ranked_chains: Sequence[_MatchChain]) -> list[_MatchChain]:
    selected: list[_MatchChain] = []
    for chain in ranked_chains:
        insert_index = bisect_left(selected, chain)
        neighbours = selected[max(insert_index - 1, 0) : insert_index + 1]
        if all(
            other.stop <= chain.start or chain.stop <= other.start
            for other in neighbours
        ):
            selected.insert(insert_index, chain)
    return selected
