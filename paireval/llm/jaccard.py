"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Count every shingle across the corpus. A shingle that occurs once cannot add to any overlap, so
   each document keeps only its shared shingles, and is a candidate only if it has enough to match.
2. Deduplicate identical sets into equivalence classes. Bucket the classes by their minimum shingle,
   which tends to co-locate similar sets, and split the buckets into chunks of bounded size.
3. Apply prefix and positional filtering. Two matching sets share a shingle among their rarest few
   (their *prefixes*) and have enough shingles after it. A class is therefore compared only with
   buckets, including its own, that have a prefix overlap early enough for their set sizes.
4. Process each pair of chunks as a *tile*: build an inverted index over one chunk and query it with
   the sets of the other using DivideSkip.

A dense group of near duplicates (the ``crowd`` column) would produce a very large number of tiles.
Unless all links must be counted, most of the group is first connected into a cluster (the ``team``
column), whose members need no further comparison with each other. Each class in a dense group is
compared with the most typical one. If many remain unclustered, as with pages generated from one
template, they are compared with random group members until their number stops falling quickly.
"""

import hashlib
import math
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paireval.llm.components import (
    TILE_LINKS_SCHEMA,
    TileLinks,
    connected_components,
    assign_components,
)
from paireval.llm.divide_skip import InvertedIndex
from paireval.llm.frames import settle
from paireval.llm.tables import select_id_and_text
from paireval.llm.tally import BLOCK_BYTES, BlockKeyCounts, ValueLookup
from paireval.llm.texts import SHINGLE_WORDS, Ragged, shingle_sets
from paireval.operators.basics import aggregate, with_columns, empty_frame, project
from paireval.operators.joins import broadcast_if_small, lookup_join, salted_join

CHUNK_SETS = 512

_CHUNK_SHINGLES = 1 << 20
# A shingle identifies a dense group if its prefix count exceeds this fraction of the chunk size.
_DENSE_GROUP_THRESHOLD = 1 / 8
# Stop iterating when a round leaves more than this fraction of the unclustered classes.
_STALL_RATIO = 3 / 4
# Counting needs fewer hash bits than comparison: a collision only overestimates a frequency.
_COUNTED_BITS_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)

_SHINGLE_SET_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, shared ARRAY<BIGINT>, typicality DOUBLE"
_LINK_SCHEMA = f"{TILE_LINKS_SCHEMA}, team BIGINT"


def link_documents(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = False,
    chunk_sets: int = CHUNK_SETS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with doc_id, n_shingles, component_id (the minimum doc_id in its
    connected component) and kept (whether doc_id equals component_id). ``count_links`` adds
    n_links, the number of other rows it matches; the cost is quadratic in the size of a group of
    distinct near duplicates. ASCII letters are lowercased, and shingles are compared by 64-bit
    hash. ``chunk_sets`` and ``block_bytes`` bound per-task memory and never affect the result.

    A text shorter than a shingle counts as one shingle, and long texts are not truncated. The
    threshold is inclusive. Null texts and texts without words match nothing. A row with a null
    doc_id also matches nothing; it is kept and has a null component_id. Repeated rows count as
    duplicates of each other. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    sets = settle(
        _build_shared_shingle_sets(
            select_id_and_text(documents), min_similarity, shingle_words, block_bytes
        )
    )
    classes = aggregate(
        sets.where("digest IS NOT NULL"),
        ["digest"],
        node="min(doc_id)",
        copies="count(*)",
        **{
            column: f"first({column})"
            for column in ("n_shingles", "shared", "typicality")
        },
    )
    join = _TiledJoin(settle(classes), min_similarity, chunk_sets)
    dense_group_links, clusters = join.no_teams() if count_links else join.form_teams()
    links = dense_group_links.union(join.other_links(clusters)).drop("team")
    components = assign_components(
        sets.select("doc_id", "n_shingles", "digest"), "doc_id", links
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Keep the first document of each component found by ``link_documents``, with all columns.

    Rows with the same doc_id and text are deduplicated, including those with a null doc_id. Only
    rows with a non-unique doc_id go through that window, which is partitioned by doc_id and text.
    """
    # Wrap doc_id in an array to make the join key null-safe.
    join_key = "array(bigint(doc_id)) AS identity"
    keyed_rows = project(documents, join_key, given="struct(*)")
    duplicate_ids = aggregate(links, [join_key], kept="every(kept)", n_rows="count(*)")
    duplicate_ids = settle(duplicate_ids.where("NOT kept OR n_rows > 1"))
    unique_rows = keyed_rows.join(
        broadcast_if_small(duplicate_ids), "identity", "left_anti"
    )
    repeated_id_rows = keyed_rows.join(
        broadcast_if_small(duplicate_ids.where("kept")), "identity", "left_semi"
    )
    row_number_expr = "row_number() OVER (PARTITION BY given.doc_id, md5(given.text) ORDER BY given.doc_id)"
    deduplicated_rows = project(repeated_id_rows, "given", copy=row_number_expr).where(
        "copy = 1"
    )
    return unique_rows.select("given.*").union(deduplicated_rows.select("given.*"))


def _build_shared_shingle_sets(
    documents: DataFrame, min_similarity: Fraction, shingle_words: int, block_bytes: int
) -> DataFrame:
    """Return each set's size and, for match candidates, its digest and shared shingles.

    Shared shingles are sorted rarest first. ``typicality`` is proportional to the cosine similarity
    between the set and the corpus shingle frequencies. Among near duplicates, it is highest for the
    original.
    """

    def emit_shingle_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys = (
            np.concatenate(shingle_sets(batch["text"], shingle_words))
            & _COUNTED_BITS_MASK
        )
        return keys, np.ones(len(keys), np.uint8)

    def build_set_columns(
        batch: pa.RecordBatch, lookup_frequencies: ValueLookup
    ) -> dict:
        sets = shingle_sets(batch["text"], shingle_words)
        sizes = [len(shingles) for shingles in sets]
        counts = np.split(
            lookup_frequencies(np.concatenate(sets) & _COUNTED_BITS_MASK),
            np.cumsum(sizes),
        )
        digests, shared, typicality = ([None] * len(sets) for _ in range(3))
        for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
            n_shared = int(np.count_nonzero(counts[row]))
            if (
                doc_id is not None
                and n_shared
                and n_shared >= min_similarity * sizes[row]
            ):
                digests[row] = hashlib.blake2b(sets[row], digest_size=16).digest()
                frequency_order = np.argsort(counts[row], kind="stable")
                shared[row] = sets[row][frequency_order[-n_shared:]].view(np.int64)
                typicality[row] = counts[row].sum() / math.sqrt(sizes[row])
        candidate_columns = {
            "digest": digests,
            "shared": shared,
            "typicality": typicality,
        }
        return {"doc_id": batch["doc_id"], "n_shingles": sizes, **candidate_columns}

    key_counts = BlockKeyCounts.of(documents, emit_shingle_counts, block_bytes)
    return key_counts.read_with(
        project(key_counts.totals(at_least=2), "key", value="n"),
        build_set_columns,
        _SHINGLE_SET_SCHEMA,
    )


class _TiledJoin:
    """Similarity join that selects candidates from class summaries before shuffling full sets."""

    def __init__(
        self, classes: DataFrame, min_similarity: Fraction, chunk_sets: int
    ) -> None:
        self._classes = classes
        self._similarity = min_similarity
        self._chunk_sets = chunk_sets
        numerator, denominator = min_similarity.as_integer_ratio()
        min_overlap_expr = (
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        # Target half a chunk per bucket on average, so that few buckets need splitting.
        n_buckets = 2 * classes.count() // chunk_sets + 1
        self._outlines = project(
            classes,
            ["digest", "node", "n_shingles", "typicality"],
            n_shared="size(shared)",
            prefix=f"slice(shared, 1, int(size(shared) - {min_overlap_expr} + 1))",
            load=f"greatest(size(shared), {_CHUNK_SHINGLES // chunk_sets})",
            bucket=f"pmod(array_min(shared), {n_buckets})",
        )

    def no_teams(self) -> tuple[DataFrame, DataFrame]:
        """Return empty links and cluster assignments with the same schemas as ``form_teams``."""
        links = empty_frame(self._classes.sparkSession, _LINK_SCHEMA)
        return links, links.select("digest", "team")

    def form_teams(self) -> tuple[DataFrame, DataFrame]:
        """Return a subset of the links within dense groups, and the cluster assignments they imply."""
        prefixes = project(
            self._outlines, ["digest", "typicality"], shingle="explode(prefix)"
        )
        most_typical_expr = "max(struct(typicality, digest))"
        shingle_stats = aggregate(
            prefixes, ["shingle"], n="count(*)", top=most_typical_expr
        )
        dense_groups = settle(
            shingle_stats.where(f"n > {self._chunk_sets * _DENSE_GROUP_THRESHOLD}")
        )
        if dense_groups.isEmpty():
            return self.no_teams()

        chunked = _assign_chunks(self._outlines)
        class_columns = ["digest", "node", "load", "chunk"]
        prefixes = project(chunked, class_columns, shingle="explode(prefix)")
        dense_prefixes = lookup_join(
            prefixes, dense_groups, ["shingle"], spread_by="digest"
        )
        candidates = settle(
            aggregate(dense_prefixes, class_columns, leader="max(top).digest")
        )
        candidates = project(
            candidates, "*", team="xxhash64(leader)", tile="array(team, chunk)"
        )
        query_routes = project(
            candidates, ["tile", "digest", "team"], indexed="false", asks="true"
        )
        index_routes = project(
            candidates, "tile", digest="leader", indexed="true", asks="false"
        )
        routes = query_routes.unionByName(
            index_routes.distinct(), allowMissingColumns=True
        )
        links = settle(self._search(routes))

        clusters = links.where("team IS NOT NULL").select("digest", "team")
        members = project(candidates, ["digest", "node", "load"], crowd="team")
        prev_n_tiles = math.inf
        for seed in count():
            assignments = members.join(clusters, "digest", "left")
            chunk_count_exprs = {
                "n_parts": _n_chunks_expr("load"),
                "n_tiles": _n_chunks_expr("nvl2(team, 0, load)"),
            }
            pending_groups = settle(
                aggregate(assignments, ["crowd"], **chunk_count_exprs).where(
                    "n_tiles > 1"
                )
            )
            n_tiles = pending_groups.selectExpr("sum(n_tiles)").first()[0]
            if not n_tiles or n_tiles > _STALL_RATIO * prev_n_tiles:
                return links, clusters
            assignments = lookup_join(
                assignments, pending_groups, ["crowd"], spread_by="digest"
            )
            links = links.union(
                settle(self._search(_assign_random_tiles(assignments, seed)))
            )
            clusters = self._largest_teams(members, links)
            prev_n_tiles = n_tiles

    def other_links(self, clusters: DataFrame) -> DataFrame:
        """Find all links between classes that are not in the same cluster."""
        summaries = self._outlines.join(clusters, "digest", "left")
        summaries = settle(with_columns(summaries, bucket="coalesce(team, bucket)"))
        numerator, denominator = self._similarity.as_integer_ratio()
        prefixes = project(
            project(
                _assign_chunks(summaries),
                ["*", "posexplode(prefix) AS (place, shingle)"],
            ),
            ["digest", "team", "bucket", "chunk", "shingle", "n_shingles"],
            # Positional filter: the largest set size that can match if no rarer shingle is shared.
            reach=f"(n_shared - place) * {numerator + denominator}L div {numerator} - n_shingles",
        )
        size_bounds = {"smallest": "min(n_shingles)", "farthest": "max(reach)"}
        bucket_stats = aggregate(
            prefixes,
            ["shingle", "bucket AS other"],
            n_holders="count(*)",
            **size_bounds,
        )
        candidates = salted_join(
            prefixes, bucket_stats, ["shingle"], spread_by="digest"
        )
        candidates = candidates.where(
            "other <> bucket OR n_holders > 1 AND team IS NULL"
        )
        candidates = candidates.where("smallest <= reach AND n_shingles <= farthest")
        probes = project(candidates, ["digest", "chunk"], bucket="other").distinct()
        probes = lookup_join(
            probes,
            _find_oversized_buckets(summaries),
            ["bucket"],
            "left",
            spread_by="digest",
        )
        probes = project(
            probes, "*", part="explode(sequence(0L, coalesce(n_parts, 1) - 1))"
        )
        routes = project(
            project(probes, "*", other="xxhash64(bucket, part)"),
            "digest",
            tile="array(least(chunk, other), greatest(chunk, other))",
            indexed="chunk <= other",
            asks="chunk >= other",
            team="bigint(NULL)",
        )
        return self._search(routes)

    def _largest_teams(self, members: DataFrame, links: DataFrame) -> DataFrame:
        """Use the largest connected component of each dense group as its cluster.

        Small components are skipped because they would add more comparisons than they save.
        """
        roots = connected_components(links.select("node", "partner"))
        assignments = members.join(roots, "node", "left")
        assignments = project(
            assignments, ["digest", "crowd"], team="xxhash64(coalesce(root, node))"
        )
        sizes = aggregate(assignments, ["crowd", "team"], n="count(*)")
        sizes = sizes.where(f"n > {self._chunk_sets * _DENSE_GROUP_THRESHOLD}")
        largest = aggregate(sizes, ["crowd"], team="max(struct(n, team)).team")
        clustered = lookup_join(
            assignments, largest, ["crowd", "team"], "left_semi", spread_by="digest"
        )
        return settle(clustered.select("digest", "team"))

    def _search(self, routes: DataFrame) -> DataFrame:
        """Shuffle the classes to their tiles and find the links within each ``tile``.

        Within a tile, a class is indexed (``indexed``), used as a query (``asks``), or both.
        """
        min_similarity = self._similarity

        def search_tile(tile: pa.Table) -> pa.Table:
            return _find_tile_links(tile, min_similarity)

        return (
            self._classes.join(routes, "digest")
            .groupBy("tile")
            .applyInArrow(search_tile, _LINK_SCHEMA)
        )


def _assign_random_tiles(members: DataFrame, seed: int) -> DataFrame:
    """Hash-partition the unclustered members of each dense group across ``n_tiles`` tiles.

    Each tile also receives a random sample of the group's cluster. Unclustered members are assigned
    twice, so that components found in different tiles are connected to each other.
    """
    replicated = project(members, "*", deal="explode(array(0, 1))")
    partition_expr = (
        f"pmod(xxhash64({seed}, deal, digest), nvl2(team, n_parts, n_tiles))"
    )
    replicated = project(replicated, "*", part=partition_expr).where("part < n_tiles")
    route_columns = {"indexed": "true", "asks": "true", "team": "bigint(NULL)"}
    return project(
        replicated, "digest", tile="array(crowd, deal, part)", **route_columns
    )


def _n_chunks_expr(load_expr: str) -> str:
    return f"ceil(sum({load_expr}) / {_CHUNK_SHINGLES})"


def _find_oversized_buckets(summaries: DataFrame) -> DataFrame:
    """Return the buckets that must be split, with the number of chunks each one needs."""
    return aggregate(summaries, ["bucket"], n_parts=_n_chunks_expr("load")).where(
        "n_parts > 1"
    )


def _assign_chunks(summaries: DataFrame) -> DataFrame:
    summaries = lookup_join(
        summaries,
        _find_oversized_buckets(summaries),
        ["bucket"],
        "left",
        spread_by="digest",
    )
    partition_expr = "pmod(xxhash64(digest), coalesce(n_parts, 1))"
    return project(summaries, "*", chunk=f"xxhash64(bucket, {partition_expr})")


def _find_tile_links(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    tile = tile.sort_by("n_shingles")
    sizes = tile["n_shingles"].to_numpy()
    shared = tile["shared"].combine_chunks()
    sets = Ragged(shared.values.to_numpy(), shared.offsets.to_numpy()).lists()
    is_indexed = tile["indexed"].to_numpy()
    is_query = tile["asks"].to_numpy()
    indexed_rows = np.flatnonzero(is_indexed)
    links = TileLinks(tile)
    if not len(indexed_rows):
        return links.table("team")

    index = InvertedIndex([sets[row] for row in indexed_rows])
    indexed_sizes = sizes[indexed_rows]
    for position, row in enumerate(np.flatnonzero(is_query)):
        size = int(sizes[row])
        min_overlap = math.ceil(size * min_similarity)
        start, stop = np.searchsorted(
            indexed_sizes, [min_overlap, size // min_similarity + 1]
        )
        # Within a single chunk, search only earlier sets so that each pair is found once.
        candidate_range = range(start, position if is_indexed[row] else stop)
        matches, overlaps = index.search(sets[row], min_overlap, candidate_range)
        union_sizes = size + indexed_sizes[matches] - overlaps
        matches = matches[
            overlaps * min_similarity.denominator
            >= union_sizes * min_similarity.numerator
        ]
        links.add(np.full(len(matches), row), indexed_rows[matches])
    return links.table("team")
