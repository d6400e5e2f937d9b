"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

As in Ding et al. (2024), a document is split only if it exceeds the sequence length. Pieces are
placed in decreasing order of difficulty, each in the tightest-fitting bin. Each bin also tracks two
bitmaps: the duplicate clusters it contains, and the sources that have reached their limit. The
search starts at the tightest bin with enough space and continues until it finds a compatible one.

Pieces are hash-partitioned into pools of bounded size, which are packed independently. This spreads
a large source or cluster across all pools and gives each pool the corpus's length distribution.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paireval.llm.frames import settle
from paireval.llm.texts import word_count, split_words
from paireval.operators.basics import aggregate, with_columns, project

CAPACITY = 2048
MAX_PER_SOURCE = 2
POOL_PIECES = 8192

_CONFLICT_WEIGHT = 2.0

_PIECE_COLUMNS = (
    "doc_id",
    "text_hash",
    "copy",
    "first_word",
    "n_words",
    "source",
    "cluster_id",
)
_PLACEMENT_SCHEMA = """doc_id BIGINT, text_hash BIGINT, copy BIGINT, first_word BIGINT, n_words BIGINT,
    source STRING, cluster_id BIGINT, bin_id BIGINT, bin_offset BIGINT"""


@dataclass
class _Bin:
    clusters: int = 0
    closed_sources: int = 0
    sources: list[int] = field(default_factory=list)


def pack_best_fit(
    documents: DataFrame,
    *,
    capacity: int = CAPACITY,
    max_per_source: int | None = MAX_PER_SOURCE,
    cluster: str = "xxhash64(text)",
    components: DataFrame | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack all documents into bins of ``capacity`` words without dropping any words.

    A bin holds at most one piece per cluster and ``max_per_source`` pieces per ``source``: 1 means
    pieces from the same source never share a bin, and None disables the limit. ``cluster`` is an
    integer SQL expression that groups exact duplicates by default. If ``components`` from a
    near-duplicate join is given, a document's component_id overrides its cluster, so that
    near-duplicates are separated too.

    Returns one row per piece: doc_id, text_hash, copy, first_word and n_words (its span in the
    text), source, cluster_id, bin_id (unique but not consecutive) and bin_offset (in words).

    Null texts and texts with no words produce no pieces. A long text is split into full bins and a
    remainder. A null source or cluster never conflicts. Ties between bins go to the oldest.
    Duplicate rows are all packed and numbered from 0 in ``copy``; doc_id may be null. Other columns
    are ignored, and empty input produces empty output.
    """
    if capacity < 1 or (max_per_source is not None and max_per_source < 1):
        raise ValueError(
            "A bin must have room for a word, and for a piece of each source"
        )
    sizes_df = project(
        documents,
        doc_id="bigint(doc_id)",
        text_hash="xxhash64(text)",
        source="string(source)",
        cluster_id=f"bigint({cluster})",
        size=word_count("text"),
    )
    sizes_df = aggregate(sizes_df, sizes_df.columns, copies="count(*)")
    if components is not None:
        component_ids = aggregate(
            components, ["doc_id"], component_id="min(component_id)"
        )
        sizes_df = sizes_df.join(component_ids, "doc_id", "left")
        sizes_df = with_columns(
            sizes_df, cluster_id="coalesce(component_id, cluster_id)"
        )
    sizes_df = settle(sizes_df).where("size > 0")
    n_pieces = (
        sizes_df.selectExpr(f"sum(copies * ceil(size / {capacity}))").first()[0] or 1
    )
    pieces = project(sizes_df, "*", copy="explode(sequence(0L, copies - 1))")
    pieces = project(
        pieces, "*", first_word=f"explode(sequence(0L, size - 1, {capacity}L))"
    )
    n_pools = math.ceil(n_pieces / pool_pieces)
    pool_expr = f"pmod(xxhash64(doc_id, text_hash, copy, first_word), {n_pools})"
    pieces = project(
        pieces, "*", n_words=f"least(size - first_word, {capacity})", pool=pool_expr
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        def get_columns() -> Iterator[list]:
            return (
                pool[name].to_pylist() for name in ("n_words", "source", "cluster_id")
            )

        pool = pool.sort_by([(name, "ascending") for name in _PIECE_COLUMNS])
        pool = pool.take(order_by_difficulty(*get_columns(), capacity, max_per_source))
        bins, offsets = np.array(
            list(assign_best_fit_bins(*get_columns(), capacity, max_per_source)),
            np.int64,
        ).T
        bin_ids = pa.array(pool["pool"].to_numpy() << 32 | bins)
        placements = pool.select(_PIECE_COLUMNS).append_column("bin_id", bin_ids)
        return placements.append_column("bin_offset", pa.array(offsets))

    pools = pieces.select(*_PIECE_COLUMNS, "pool").groupBy("pool")
    return pools.applyInArrow(pack_pool, _PLACEMENT_SCHEMA)


def build_packed_sequences(documents: DataFrame, placements: DataFrame) -> DataFrame:
    """Return one row per bin: bin_id, n_words, and the doc_ids and texts of its pieces in order.

    The words of each piece are joined with single spaces.
    """
    spans = aggregate(
        placements,
        ["array(doc_id, text_hash) AS document", "copy"],
        spans="collect_list(struct(doc_id, bin_id, bin_offset, first_word, n_words))",
    )
    texts = project(documents, "text", document="array(bigint(doc_id), xxhash64(text))")
    texts = texts.dropDuplicates(["document"]).join(spans, "document")
    piece_text_expr = (
        "array_join(slice(words, int(span.first_word) + 1, int(span.n_words)), ' ')"
    )
    pieces_expr = f"transform(spans, span -> named_struct('span', span, 'text', {piece_text_expr}))"
    pieces = texts.selectExpr(
        f"inline(transform(array({split_words('text')}), words -> {pieces_expr})[0])"
    )
    bins = aggregate(
        pieces.select("span.*", "text"),
        ["bin_id"],
        n_words="sum(n_words)",
        pieces="sort_array(collect_list(struct(bin_offset, doc_id, text)))",
    )
    return project(
        bins, ["bin_id", "n_words"], doc_ids="pieces.doc_id", texts="pieces.text"
    )


def order_by_difficulty(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_per_source: int | None,
) -> list[int]:
    """Return piece indices in descending order of size plus conflicts (Muritiba et al., 2010).

    A large cluster or source needs many bins, however small its pieces are. Placed last, those
    pieces would find every bin full and open new ones; placed early, they leave space for others.
    """
    min_bins = sum(sizes) / capacity
    source_counts = Counter(sources)
    cluster_counts = Counter(clusters)
    source_counts[None] = cluster_counts[None] = 0

    def score_difficulty(index: int) -> float:
        source_bins = (
            source_counts[sources[index]] / max_per_source if max_per_source else 0
        )
        bins_needed = max(source_bins, cluster_counts[clusters[index]])
        return sizes[index] / capacity + _CONFLICT_WEIGHT * bins_needed / min_bins

    return sorted(range(len(sizes)), key=score_difficulty, reverse=True)


def assign_best_fit_bins(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    max_per_source: int | None,
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and the offset within that bin for each piece, in input order."""
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in zip(sizes, _bits(sources), _bits(clusters)):
        for position in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            target_bin = bins[open_bins[position][1]]
            if not (
                target_bin.closed_sources & source_mask
                or target_bin.clusters & cluster_mask
            ):
                free_space, bin_index = open_bins.pop(position)
                break
        else:
            target_bin = _Bin()
            free_space = capacity
            bin_index = len(bins)
            bins.append(target_bin)
        target_bin.clusters |= cluster_mask
        target_bin.sources.append(source_mask)
        if target_bin.sources.count(source_mask) == max_per_source:
            target_bin.closed_sources |= source_mask
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
        yield bin_index, capacity - free_space


def _bits(values: Sequence[Hashable]) -> list[int]:
    """Map each duplicated value to its own bit; nulls and unique values cannot conflict and get 0."""
    duplicates = (
        value for value, n in Counter(values).items() if n > 1 and value is not None
    )
    mask_by_value = {value: 1 << i for i, value in enumerate(duplicates)}
    return [mask_by_value.get(value, 0) for value in values]
