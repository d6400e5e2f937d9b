"""Cross-tokenizer alignment over a corpus, for transferring token-level signals between models.

Both tokenizers encode the same bytes. Wherever a token from each ends at the same byte offset, a
*group* ends and those two tokens form a *link*. The link count of each id pair determines which
token in the first vocabulary best matches a token in the second.

Texts are encoded once and never shuffled. Each block of a few megabytes produces an inverted index:
for each id pair, a compressed bitmap of its documents plus bit planes for the link counts. Popcounts
give the per-pair totals, and the same postings map those totals back to the documents. Each pair
has one row per block, regardless of its frequency.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paireval.functions.arrays import total
from paireval.llm import pair_bitmaps
from paireval.llm.frames import arrow_schema, settle
from paireval.llm.tables import select_id_and_text
from paireval.llm.texts import Ragged, iter_large_slices
from paireval.llm.tokenizing import Tokenizer
from paireval.operators.basics import aggregate, with_columns, project
from paireval.operators.joins import lookup_join

_BLOCK_MEGABYTES = 4
_PAIR_KEY = ["a_id", "b_id"]
_DOCUMENT_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "groups"]
_INDEX_ENTRY_SCHEMA = f"""block BIGINT, slot INT, doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT,
    groups STRING, a_id INT, b_id INT, {pair_bitmaps.BITMAP_SCHEMA}"""
# Each link's contribution to a document's scores, as SQL over the totals of its pair.
_SCORE_EXPRESSIONS = {
    "n_links": "1L",
    "n_best": "bigint(is_best)",
    "count_sum": "n_links",
    "n_exclusive": "bigint(n_documents = 1)",
}
# Separator after an id: within one side, between sides A and B, between groups, at end of text.
_SEPARATORS = (",", "|", ";", "")


class Alignment(NamedTuple):
    """Token ids from both tokenizers for a batch of texts, with masks of group-ending tokens."""

    a: Ragged
    b: Ragged
    a_is_linked: np.ndarray
    b_is_linked: np.ndarray


@dataclass(frozen=True)
class Aligner:
    """Aligns the output of two tokenizers that encode the same bytes."""

    a: Tokenizer
    b: Tokenizer

    def __post_init__(self) -> None:
        if self.a.leading_space != self.b.leading_space:
            raise ValueError(
                "Either both tokenizers put a space before the text, or neither"
            )

    def align(self, texts: pa.Array) -> Alignment:
        """Encode texts with both tokenizers. A text that fails either round trip gets no tokens."""
        encodings = [
            (tokenizer.encode(texts), tokenizer.token_bytes)
            for tokenizer in (self.a, self.b)
        ]
        input_bytes = pa.array(self.a.input_of(texts), pa.large_binary())
        is_lossless = pc.and_(
            *(
                pc.equal(_concat_token_strings(*encoding), input_bytes)
                for encoding in encodings
            )
        )
        is_lossless = is_lossless.to_numpy(zero_copy_only=False)

        tokens, end_offsets = [], []
        end_counts = np.zeros(
            pc.sum(pc.binary_length(input_bytes), min_count=0).as_py() + 1, np.uint8
        )
        for ids, token_bytes in encodings:
            tokens.append(
                ids
                if is_lossless.all()
                else ids.where(np.repeat(is_lossless, ids.sizes()))
            )
            end_offsets.append(
                np.cumsum(pc.binary_length(token_bytes).to_numpy()[tokens[-1].values])
            )
            end_counts[end_offsets[-1]] += 1
        return Alignment(
            *tokens, *(end_counts[offsets] == len(encodings) for offsets in end_offsets)
        )

    def spell(self, alignment: Alignment) -> pa.Array:
        """Serialise each text's groups as decimal ids, like ``a1,a2|b1;a3|b2,b3``."""
        a, b, a_is_linked, b_is_linked = alignment
        b_separator_ids = 2 * b_is_linked.astype(np.int32)
        b_separator_ids[b.bounds[1:][b.sizes() > 0] - 1] = _SEPARATORS.index("")
        group_sizes = (
            np.diff(np.flatnonzero(mask), prepend=-1)
            for mask in (a_is_linked, b_is_linked)
        )
        group_sizes = np.column_stack(list(group_sizes))
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        string_indices = np.empty(len(is_a), np.int32)
        string_indices[is_a] = len(_SEPARATORS) * a.values + a_is_linked
        string_indices[~is_a] = len(_SEPARATORS) * b.values + b_separator_ids
        return _concat_token_strings(
            Ragged(string_indices, a.bounds + b.bounds), self._numerals
        )

    @cached_property
    def n_ids(self) -> int:
        """The size of the larger vocabulary."""
        return max(len(self.a.token_bytes), len(self.b.token_bytes))

    @cached_property
    def _numerals(self) -> pa.Array:
        id_strings = (
            f"{token_id}{separator}"
            for token_id in range(self.n_ids)
            for separator in _SEPARATORS
        )
        return pa.array(id_strings, pa.large_string())


@dataclass(frozen=True)
class LinkIndex:
    """Inverted index of token links, returned by ``build_link_index``.

    ``documents`` has doc_id, n_a, n_b, n_groups, groups, ``block`` and ``slot``. ``postings`` has
    one row per block and (a_id, b_id) pair, with bitmaps over the block's slots.
    """

    documents: DataFrame
    postings: DataFrame

    def pairs(self) -> DataFrame:
        """Return each linked id pair with its corpus-wide n_documents and n_links.

        ``is_best`` flags the pairs with the most links for their b_id, including ties. The number
        of rows per b_id is bounded by the size of the first vocabulary.
        """
        totals_df = aggregate(
            self.postings,
            _PAIR_KEY,
            n_documents=f"sum({pair_bitmaps.N_DOCUMENTS})",
            n_links=f"sum({pair_bitmaps.N_OCCURRENCES})",
        )
        return project(
            totals_df, "*", is_best="n_links = max(n_links) OVER (PARTITION BY b_id)"
        )

    def scores(self) -> DataFrame:
        """Return doc_id, n_a, n_b, n_groups, groups and four link scores for every input row.

        n_links counts all of the row's links, n_best those whose pair has ``is_best`` set, and
        n_exclusive those whose pair occurs in no other row. count_sum is the sum, over the row's
        links, of the pair's corpus-wide link count.
        """
        return self._sum_over_links(self.pairs(), _SCORE_EXPRESSIONS)

    def documents_with(self, pairs_df: DataFrame) -> DataFrame:
        """Return doc_id and the matching n_links for rows containing any given (a_id, b_id) pair.

        Duplicate pairs count once, and a pair with a null id matches nothing.
        """
        link_counts_df = self._sum_over_links(
            pairs_df.select(*_PAIR_KEY).distinct(), {"n_links": "1L"}
        )
        return link_counts_df.where("n_links > 0").select("doc_id", "n_links")

    def vocabulary_map(self) -> DataFrame:
        """Map each linked b_id to its best-matching a_id, for example to transfer embeddings.

        Ties go to the lowest a_id. ``share`` is that a_id's fraction of the b_id's n_links.
        n_documents counts the rows in which the b_id has any link, using the union of its pairs'
        bitmaps.
        """

        def count_documents(postings: pa.Table) -> pa.Table:
            b_ids, counts = pair_bitmaps.count_union_by_group(
                postings, postings["b_id"].to_numpy()
            )
            return pa.table({"b_id": b_ids.astype(np.int32), "n": counts})

        grouped_by_block = self.postings.select(
            "block", "b_id", "places", "documents"
        ).groupBy("block")
        block_counts_df = grouped_by_block.applyInArrow(
            count_documents, "b_id INT, n BIGINT"
        )
        best_matches_df = aggregate(
            self.pairs(),
            ["b_id"],
            a_id="min(a_id) FILTER (WHERE is_best)",
            share="max(n_links) / sum(n_links)",
            n_links="sum(n_links)",
        )
        return best_matches_df.join(
            aggregate(block_counts_df, ["b_id"], n_documents="sum(n)"), "b_id"
        )

    def _sum_over_links(
        self, pairs_df: DataFrame, weight_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Sum each SQL expression, evaluated on ``pairs_df``, over every document's links."""
        weights_df = project(
            pairs_df, _PAIR_KEY, weights=f"array({', '.join(weight_exprs.values())})"
        )
        weighted_df = lookup_join(
            self.postings.drop("documents"), weights_df, _PAIR_KEY, spread_by="block"
        )
        template_df = project(
            self.documents,
            _DOCUMENT_COLUMNS,
            **dict.fromkeys(weight_exprs, "bigint(NULL)"),
        )

        def score_block(documents: pa.Table, postings: pa.Table) -> pa.Table:
            weights = (
                pc.list_flatten(postings["weights"])
                .to_numpy()
                .reshape(-1, len(weight_exprs))
                .T
            )
            sums = pair_bitmaps.sum_by_slot(postings, weights, len(documents))
            columns = [
                *documents.select(_DOCUMENT_COLUMNS).columns,
                *sums[:, documents["slot"].to_numpy()],
            ]
            return pa.table(columns, names=[*_DOCUMENT_COLUMNS, *weight_exprs])

        # Both cogroup sides come from the same table, so re-alias the columns to avoid ambiguity.
        documents_df = self.documents.toDF(*self.documents.columns)
        cogrouped = documents_df.groupBy("block").cogroup(weighted_df.groupBy("block"))
        return cogrouped.applyInArrow(score_block, template_df.schema)


def align_tokens(documents_df: DataFrame, aligner: Aligner) -> DataFrame:
    """Return doc_id, a_ids, b_ids and the group end offsets a_ends and b_ends for every row.

    Edge cases are handled as in ``build_link_index``. Nothing is shuffled or persisted.
    """
    broadcast_aligner = documents_df.sparkSession.sparkContext.broadcast(aligner)
    array_columns = ("a_ids", "b_ids", "a_ends", "b_ends")

    def get_group_ends(ids: Ragged, is_linked: np.ndarray) -> Ragged:
        positions = (
            np.arange(len(ids.values)) - np.repeat(ids.bounds[:-1], ids.sizes()) + 1
        )
        return Ragged(positions.astype(np.int32), ids.bounds).where(is_linked)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_large_slices(batches, _BLOCK_MEGABYTES):
            a, b, a_is_linked, b_is_linked = broadcast_aligner.value.align(
                batch["text"]
            )
            ragged_arrays = (
                a,
                b,
                get_group_ends(a, a_is_linked),
                get_group_ends(b, b_is_linked),
            )
            columns = [
                pa.ListArray.from_arrays(ragged.bounds, ragged.values)
                for ragged in ragged_arrays
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", *array_columns]
            )

    schema = ", ".join(
        ["doc_id BIGINT", *(f"{name} ARRAY<INT>" for name in array_columns)]
    )
    return select_id_and_text(documents_df).mapInArrow(align_partition, schema)


def project_token_values(
    aligned_df: DataFrame, values_col: str = "a_values"
) -> DataFrame:
    """Add ``b_values`` to ``align_tokens`` output that has one numeric value per A token.

    Each group's values are summed and split equally among its B tokens, so log-probabilities keep
    the same sum within every group. A null value makes its group's values null, and a null array
    returns null. An array whose length differs from ``a_ids`` raises an error. Nothing is shuffled.
    """
    a_start, b_start = (f"coalesce(get({side}_ends, n - 1), 0)" for side in "ab")
    group_sum = total(f"slice(`{values_col}`, {a_start} + 1, a_ends[n] - {a_start})")
    group_values = f"array_repeat({group_sum} / (b_end - {b_start}), b_end - {b_start})"
    b_values_expr = f"""CASE
        WHEN `{values_col}` IS NULL THEN NULL
        WHEN size(`{values_col}`) <> size(a_ids) THEN raise_error('Each token of A needs one number')
        ELSE flatten(transform(b_ends, (b_end, n) -> {group_values}))
    END"""
    return with_columns(aligned_df, b_values=b_values_expr)


def build_link_index(
    documents_df: DataFrame, aligner: Aligner, *, groups_as: str = "groups"
) -> LinkIndex:
    """Align every text and materialise an inverted index of its links in the shared directory.

    ``groups`` holds the serialised alignment and is about four times as long as the text. Pass a
    SQL expression as ``groups_as`` to store something smaller, such as a hash.

    Texts that are null, empty or not encoded losslessly by both tokenizers have no tokens; their
    counts are 0 and their groups are empty. Long texts are aligned in full. Duplicate rows are
    counted and returned separately, and doc_id may be null. Other columns are ignored, and empty
    input produces empty output.
    """
    broadcast_aligner = documents_df.sparkSession.sparkContext.broadcast(aligner)
    schema = arrow_schema(_INDEX_ENTRY_SCHEMA)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            iter_large_slices(batches, _BLOCK_MEGABYTES), first_block_id
        ):
            for n_rows, columns in _index_block(batch, broadcast_aligner.value):
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type) for field in schema
                }
                yield pa.record_batch(
                    {**null_columns, **columns, "block": [block_id] * n_rows}, schema
                )

    entries_df = settle(
        with_columns(
            select_id_and_text(documents_df).mapInArrow(
                index_partition, _INDEX_ENTRY_SCHEMA
            ),
            groups=groups_as,
        )
    )
    return LinkIndex(
        entries_df.where("slot IS NOT NULL").select(
            "block", "slot", *_DOCUMENT_COLUMNS
        ),
        entries_df.where("slot IS NULL").drop("slot", *_DOCUMENT_COLUMNS),
    )


def _index_block(batch: pa.RecordBatch, aligner: Aligner) -> Iterator[tuple[int, dict]]:
    """Yield (row count, columns) for a block's documents, then for its postings."""
    alignment = aligner.align(batch["text"])
    a = alignment.a.where(alignment.a_is_linked)
    b = alignment.b.values[alignment.b_is_linked]
    links = Ragged(a.values.astype(np.int64) * aligner.n_ids + b, a.bounds)
    count_columns = {
        "n_a": alignment.a.sizes(),
        "n_b": alignment.b.sizes(),
        "n_groups": links.sizes(),
    }
    id_columns = {"slot": np.arange(len(batch)), "doc_id": batch["doc_id"]}
    yield len(batch), {
        **id_columns,
        **count_columns,
        "groups": aligner.spell(alignment),
    }
    pairs, bitmaps = pair_bitmaps.build_bitmaps(links)
    yield len(pairs), {
        **dict(zip(_PAIR_KEY, np.divmod(pairs, aligner.n_ids))),
        **bitmaps,
    }


def _concat_token_strings(ids: Ragged, token_strings: pa.Array) -> pa.Array:
    """Look up the string for each id and concatenate the strings within each list."""
    string_lists = pa.LargeListArray.from_arrays(
        ids.bounds, token_strings.take(ids.values)
    )
    return pc.binary_join(string_lists, pa.scalar("", token_strings.type))
