"""Test the pivot-based range join of embeddings against a brute-force all-pairs comparison."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from paireval.llm import jobs, range_join
from paireval.llm.range_join import assign_cells, link_vectors
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_df_with_conflicting_columns,
    compute_expected_components,
    run_reference_sql,
)

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_range_join(rows):
    def to_unit_vector(row):
        vector = row["embedding"]
        is_finite = vector and all(x is not None and math.isfinite(x) for x in vector)
        if is_finite and any(vector) and row["vec_id"] is not None:
            return l2_normalise(np.array(vector) / max(map(abs, vector)))

    unit_vectors = {
        n: unit_vector
        for n, row in enumerate(rows)
        if (unit_vector := to_unit_vector(row)) is not None
    }
    pairs = [
        (a, b)
        for (a, vector_a), (b, vector_b) in combinations(unit_vectors.items(), 2)
        if len(vector_a) == len(vector_b) and vector_a @ vector_b >= 0.9
    ]
    ids = [row["vec_id"] for row in rows]
    return [
        {"vec_id": vec_id, **links}
        for vec_id, links in zip(ids, compute_expected_components(ids, pairs))
    ]


def make_skewed_embeddings():
    rng = np.random.default_rng(6)
    centre = rng.normal(size=6)
    dense_cluster = centre + 0.2 * rng.normal(size=(150, 6))
    vectors = [
        *rng.normal(size=(250, 6)).tolist(),
        *dense_cluster.tolist(),
        *[centre.tolist()] * 30,
    ]
    invalid_vectors = [
        [0.0] * 6,
        *([*centre[:5].tolist(), x] for x in (None, math.nan, math.inf)),
        None,
    ]
    return [*vectors, *invalid_vectors, *invalid_vectors]


def test_links_and_components_match_brute_force_across_many_cells(spark):
    vectors = make_skewed_embeddings()
    scaled = [[x * factor for x in vectors[0]] for factor in (1e300, 1e-300, -1)]
    mixed_dim_vectors = [
        [],
        [1.0, 2.0],
        [1.0, 2.1],
        [1.0] * 3_000,
        [1.0] * 2_999 + [2.0],
    ]
    rows = [
        {"vec_id": 1000 - 3 * i, "embedding": vector}
        for i, vector in enumerate([*vectors, *scaled, *mixed_dim_vectors])
    ]
    rows += [rows[5], {"vec_id": None, "embedding": vectors[0]}]
    links_df = link_vectors(
        create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA),
        cell_rows=6,
        max_pivots=16,
    )
    assert_same_rows(links_df, brute_force_range_join(rows))


def test_job_matches_reference_sql_and_threshold_is_inclusive(spark, tmp_path):
    boundary_vectors = [
        [3.0, 1.0, 0.0],
        [3.0, 0.0, 1.0],
        [-3.0, 1.0, 0.0],
        [-3.0, 0.0, 1.0000001],
    ]
    vectors = [*boundary_vectors, *make_skewed_embeddings()]
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    links = collect_rows(jobs.find_embedding_duplicates(spark, tmp_path))
    components = {row["vec_id"]: row["component_id"] for row in links}
    assert [components[vec_id] for vec_id in range(4)] == [0, 0, 2, 3]
    assert_same_rows(links, run_reference_sql("find_embedding_duplicates", tmp_path))


def test_similar_pairs_are_colocated_once_with_low_replication():
    vectors = l2_normalise(np.random.default_rng(7).normal(size=(600, 3)))
    cells = assign_cells(pa.array(vectors.tolist()), vectors[:60], 0.98)
    for a, b in zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.98, 1))):
        (home_a, *replicas_a), (home_b, *replicas_b) = cells[a], cells[b]
        assert (home_a == home_b) + (home_a in replicas_b) + (home_b in replicas_a) == 1
    assert np.mean([len(cell_ids) for cell_ids in cells]) < 4


def test_core_cells_are_cliques_and_similar_pairs_are_still_colocated_once():
    vectors = l2_normalise(np.random.default_rng(33).normal(size=(600, 3)))
    cells = assign_cells(pa.array(vectors.tolist()), vectors[:60], 0.9, n_cores=40)
    is_similar = vectors @ vectors.T >= 0.9
    for a, b in zip(*np.nonzero(np.triu(is_similar, 1))):
        (home_a, *replicas_a), (home_b, *replicas_b) = cells[a], cells[b]
        assert (home_a == home_b) + (home_a in replicas_b) + (home_b in replicas_a) == 1
    home_cells = np.array([cell_ids[0] for cell_ids in cells])
    assert np.count_nonzero(home_cells < 0) > 150
    assert is_similar[(home_cells[:, None] == home_cells) & (home_cells < 0)].all()


def test_dense_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_in_tiles = range_join._in_tiles
    tile_dfs = []

    def spy_in_tiles(*args):
        tile_dfs.append(original_in_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(range_join, "_in_tiles", spy_in_tiles)
    rng = np.random.default_rng(34)
    centre = l2_normalise(rng.normal(size=32))
    dense_cluster = (centre + 0.02 * rng.normal(size=(600, 32))).tolist()
    boundary_vectors = (centre + 0.08 * rng.normal(size=(6, 32))).tolist()
    padded_vectors = [[*vector, 0.0] for vector in dense_cluster[:3]]
    vectors = [
        *boundary_vectors,
        *dense_cluster,
        *dense_cluster[:20],
        *padded_vectors,
        *rng.normal(size=(20, 32)).tolist(),
    ]
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    assert_same_rows(
        link_vectors(
            create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA),
            cell_rows=8,
        ),
        brute_force_range_join(rows),
    )
    assert tile_dfs[0].count() < 2 * len(rows)


def test_rejects_threshold_outside_cosine_range(spark):
    with pytest.raises(ValueError, match="cosine"):
        link_vectors(
            create_df_with_conflicting_columns(spark, [], EMBEDDINGS_SCHEMA),
            threshold=1.5,
        )
