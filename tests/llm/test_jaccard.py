"""Tests for the Jaccard join, T-occurrence search and connected components against brute force."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from paireval.llm import jaccard
from paireval.llm.components import (
    TILE_LINKS_SCHEMA,
    connected_components,
    assign_components,
)
from paireval.llm.divide_skip import InvertedIndex
from paireval.llm.jaccard import drop_near_duplicates, link_documents
from paireval.operators import joins
from paireval.operators.basics import aggregate, empty_frame, local_frame, project
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    document,
    replace_random_words,
    create_df_with_conflicting_columns,
    compute_expected_components,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def brute_force_jaccard_join(rows, threshold=Fraction(4, 5), shingle_size=5):
    def build_shingles(words):
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets = [build_shingles(split_words(row["text"])) for row in rows]
    ids = [row["doc_id"] for row in rows]
    valid_indices = [
        i for i in range(len(rows)) if shingle_sets[i] and ids[i] is not None
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(valid_indices, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    return [
        {"doc_id": doc_id, "n_shingles": len(shingles), **component}
        for doc_id, shingles, component in zip(
            ids, shingle_sets, compute_expected_components(ids, edges)
        )
    ]


def make_corpus_with_duplicates():
    rng = random.Random(3)
    duplicated_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 60)
    source_words = generate_text(rng, 400).split()
    texts = [
        *[duplicated_text] * 40,
        *(
            replace_random_words(rng, duplicated_text, rng.randint(1, 4))
            for _ in range(90)
        ),
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(1, 30))}"
            for _ in range(40)
        ),
        *(" ".join(source_words[start : start + 100]) for start in range(0, 300, 8)),
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(40)),
    ]
    rng.shuffle(texts)
    edge_cases = make_edge_case_documents()
    long_text = max((row["text"] or "" for row in edge_cases), key=len)
    return [
        *map(document, range(len(texts)), texts),
        *edge_cases,
        document(-5, replace_random_words(rng, long_text, 9)),
    ]


@pytest.mark.parametrize("count_links", [True, False])
def test_links_and_components_match_brute_force_across_many_tiles(spark, count_links):
    rows = make_corpus_with_duplicates()
    documents_df = create_df_with_conflicting_columns(spark, rows)
    links_df = link_documents(
        documents_df, count_links=count_links, chunk_sets=16, block_bytes=100_000
    )
    expected = brute_force_jaccard_join(rows)
    assert ("n_links" in links_df.columns) == count_links
    assert_same_rows(
        links_df, [{name: row[name] for name in links_df.columns} for row in expected]
    )

    deduplicated = collect_rows(drop_near_duplicates(documents_df, links_df))
    assert list(deduplicated[0]) == documents_df.columns
    expected_docs = {
        (row["doc_id"], row["text"])
        for row, result in zip(rows, expected)
        if result["kept"]
    }
    assert {
        (row["doc_id"], row["text"]) for row in deduplicated
    } == expected_docs and len(deduplicated) == len(expected_docs)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicates_identical_rows_with_either_join_strategy(
    spark, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    retained = [(1, "a"), (3, "b"), (3, "c"), (None, "d"), (None, "e"), (None, None)]
    dropped = [(2, "a"), (4, "b"), (4, "b"), (3, "b"), (None, "d"), (None, None)]
    rows = [document(*row) for row in retained + dropped]
    keep_flags = [
        {"doc_id": row["doc_id"], "kept": row["doc_id"] not in (2, 4)} for row in rows
    ]
    links_df = local_frame(spark, keep_flags, "doc_id BIGINT, kept BOOLEAN")
    deduplicated_df = drop_near_duplicates(
        create_df_with_conflicting_columns(spark, rows), links_df
    )
    assert_same_rows(deduplicated_df.select(*rows[0]), rows[: len(retained)])


def test_assign_components_spreads_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "8")
    members_df = project(spark.range(30_000), doc_id="7L", digest="X'01'")
    assigned_df = assign_components(
        members_df, "doc_id", empty_frame(spark, TILE_LINKS_SCHEMA)
    )
    assigned_df = project(
        assigned_df, ["n_links", "component_id"], task="spark_partition_id()"
    )
    partition_counts = collect_rows(
        aggregate(assigned_df, assigned_df.columns, n="count(*)")
    )
    assert {(row["n_links"], row["component_id"]) for row in partition_counts} == {
        (29_999, 7)
    }
    assert (
        sum(row["n"] for row in partition_counts) == 30_000
        and max(row["n"] for row in partition_counts) < 10_000
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e f g", "k l m n", "k l m n o p q r"]
    rows = list(map(document, range(4), texts))
    options = {"threshold": 0.5, "shingle_words": 2, "count_links": True}
    links = collect_rows(
        link_documents(create_df_with_conflicting_columns(spark, rows), **options)
    )
    assert {row["doc_id"]: row["component_id"] for row in links} == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }
    assert_same_rows(links, brute_force_jaccard_join(rows, Fraction(1, 2), 2))


@pytest.fixture
def n_routes(monkeypatch):
    """Record the number of sets routed to tiles by each ``_TiledJoin._search`` call."""
    original_search = jaccard._TiledJoin._search
    route_counts = []

    def search_spy(tiled_join, routes_df):
        route_counts.append(routes_df.count())
        return original_search(tiled_join, routes_df)

    monkeypatch.setattr(jaccard._TiledJoin, "_search", search_spy)
    return route_counts


def make_templated_pages(n_pages):
    """Yield pages that differ from a template in three distant words, so each matches few others."""
    rng = random.Random(23)
    for doc_id in range(n_pages):
        words = [f"w{position}" for position in range(200)]
        for segment in range(3):
            words[rng.randrange(5, 60) + 65 * segment] = f"own{doc_id}"
        yield document(doc_id, " ".join(words))


@pytest.mark.slow
def test_components_match_brute_force_when_merged_over_multiple_rounds(spark, n_routes):
    rows = [*make_templated_pages(700)]
    links_df = link_documents(
        create_df_with_conflicting_columns(spark, rows), chunk_sets=160
    )
    assert_same_rows(
        links_df,
        [
            {c: row[c] for c in links_df.columns}
            for row in brute_force_jaccard_join(rows)
        ],
    )
    assert len(n_routes) > 2 and 1 < links_df.where("kept").count() < 100


@pytest.mark.slow
def test_templated_pages_are_routed_to_few_tiles(spark, n_routes):
    assert (
        link_documents(
            create_df_with_conflicting_columns(spark, [*make_templated_pages(8_000)])
        )
        .where("kept")
        .count()
        == 1
    )
    assert sum(n_routes) < 6 * 8_000


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, n_routes):
    rng = random.Random(22)
    original = generate_text(rng, 200)
    texts = [
        *(replace_random_words(rng, original, rng.randint(1, 3)) for _ in range(3_000)),
        original,
    ]
    links_df = link_documents(
        create_df_with_conflicting_columns(
            spark, list(map(document, range(3_001), texts))
        ),
        chunk_sets=32,
    )
    assert {row["component_id"] for row in collect_rows(links_df)} == {0}
    assert sum(n_routes) < 2 * len(texts)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        link_documents(create_df_with_conflicting_columns(spark, []), threshold=0)


@pytest.mark.parametrize("density", [0.02, 0.3, 0.9])
def test_index_search_returns_exactly_the_sets_meeting_min_overlap(density):
    rng = np.random.default_rng(4)
    membership = rng.random((700, 150)) < density * 2 * rng.random(150)
    index = InvertedIndex([np.flatnonzero(row) for row in membership])
    for query_id in range(0, 700, 35):
        elements = np.append(np.flatnonzero(membership[query_id]), 999)
        overlaps = (membership & membership[query_id]).sum(axis=1)
        for min_overlap in {
            1,
            len(elements) // 2 + 1,
            len(elements) * 4 // 5 + 1,
            len(elements),
        }:
            candidate_ids = range(query_id // 2, 650)
            matched_ids, counts = index.search(elements, min_overlap, candidate_ids)
            expected = {
                set_id: overlaps[set_id]
                for set_id in candidate_ids
                if overlaps[set_id] >= min_overlap
            }
            assert dict(zip(matched_ids.tolist(), counts.tolist())) == expected


def test_connected_components_merges_path_and_star_graphs_across_tasks(spark):
    path_nodes = list(range(100, 220))
    random.Random(5).shuffle(path_nodes)
    edges = [*pairwise(path_nodes), *((999, leaf) for leaf in range(500, 560)), (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a LONG, b LONG"), edges_per_task=50
    )
    expected = dict.fromkeys(range(101, 220), 100) | dict.fromkeys(
        [*range(501, 560), 999], 500
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())
