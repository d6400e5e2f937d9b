"""Test cover trees and product quantization against brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paireval.llm import jobs
from paireval.llm.cover_tree import CoverTree
from paireval.llm.product_codes import ProductCodes, compress_vectors
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_df_with_conflicting_columns
from tests.odd_tables import read_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def nearest(points, codebook):
    distances = ((points[:, None] - codebook[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def compute_expected_codes(rows, n_parts, n_entries, length):
    """Return the valid rows, their codes, their quantization errors and the codebooks."""
    rows = [
        row
        for row in rows
        if row["embedding"] is not None and None not in row["embedding"]
    ]
    rows = [row for row in rows if all(map(math.isfinite, row["embedding"]))]
    rows.sort(
        key=lambda row: (row["vec_id"] is None, row["vec_id"] or 0, row["embedding"])
    )
    scaled = ([math.floor(256 * x) for x in row["embedding"]] for row in rows)
    vectors = np.array([vector + [0] * (length - len(vector)) for vector in scaled])
    codes, errors, codebooks = [], 0, []
    for points in np.split(vectors, n_parts, axis=1):
        codebook = points[:n_entries].copy()
        for _ in range(2):
            assignments, _ = nearest(points, codebook)
            for centroid_id in set(assignments):
                codebook[centroid_id] = (
                    points[assignments == centroid_id].sum(axis=0)
                    // (assignments == centroid_id).sum()
                )
        assignments, distances = nearest(points, codebook)
        codes.append(assignments.tolist())
        errors = errors + distances
        codebooks.append(codebook)
    return rows, [*map(bytes, zip(*codes))], errors.tolist(), np.array(codebooks)


@pytest.mark.parametrize(
    ("n_points", "width", "spread"),
    [
        (1, 3, 9),
        (500, 1, 20),
        (3000, 2, 3),
        (3000, 4, 60),
        (400, 48, 50),
        (900, 3, 1 << 28),
    ],
)
def test_cover_tree_assignments_match_brute_force(n_points, width, spread):
    rng = np.random.default_rng(n_points + width)
    points, codebook = (
        rng.integers(-spread, spread, (n, width)) for n in (n_points, 20)
    )
    codebook[7] = codebook[3]
    tree = CoverTree.over(points)
    assignments, distances = nearest(points, codebook)
    assert np.array_equal(tree.codes(codebook), (assignments, distances))
    counts, sums = tree.totals(codebook)
    assert counts.tolist() == [
        (assignments == centroid_id).sum() for centroid_id in range(20)
    ]
    assert np.array_equal(
        sums,
        [points[assignments == centroid_id].sum(axis=0) for centroid_id in range(20)],
    )


def test_clusters_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(0)
    codebook = rng.integers(-1000, 1000, (16, 4))
    points = codebook[rng.integers(16, size=8000)] + rng.integers(-20, 20, (8000, 4))
    tree = CoverTree.over(points)
    for start, size, squared_radius in zip(tree.starts, tree.sizes, tree.squared_radii):
        subtree_points = tree.points[start : start + size]
        assert ((subtree_points - subtree_points[0]) ** 2).sum(
            axis=1
        ).max() == squared_radius
    assert len(tree.assign(codebook).entries) < 80


@pytest.mark.parametrize(("n_rows", "n_partitions"), [(300, 1), (300, 5), (2, 2)])
def test_compresses_edge_case_vectors_regardless_of_partitioning(
    spark, n_rows, n_partitions
):
    vectors = np.random.default_rng(1).normal(0, 0.01, (n_rows, 7)).tolist()
    edge_cases = [
        None,
        [],
        [0.5],
        [0.0] * 7,
        [None] * 7,
        [math.nan] * 7,
        [1, -math.inf],
        vectors[0],
    ]
    rows = [
        {"vec_id": n - 4, "embedding": vector}
        for n, vector in enumerate(edge_cases + vectors)
    ]
    rows += [rows[-1], rows[2], {"vec_id": None, "embedding": vectors[1]}]
    embeddings_df = create_df_with_conflicting_columns(
        spark, rows, EMBEDDINGS_SCHEMA
    ).repartition(n_partitions)
    compressed = compress_vectors(
        embeddings_df, n_parts=4, n_entries=12, block_components=400
    )

    valid_rows, codes, errors, codebooks = compute_expected_codes(
        rows, n_parts=4, n_entries=12, length=8
    )
    expected = [
        {"vec_id": row["vec_id"], "code": code, "error": error}
        for row, code, error in zip(valid_rows, codes, errors)
    ]
    assert np.array_equal(compressed.codebooks, codebooks)
    assert_same_rows(compressed.codes, expected)
    assert np.abs(compressed.decode(codes[-1])[:7] - vectors[1]).max() < 0.03


def test_decodes_stored_codes_on_executors(spark):
    vectors = (np.random.default_rng(2).integers(-99, 99, (5, 6)) + 0.5) / 256
    rows = [
        {"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors.tolist())
    ]
    compressed = compress_vectors(
        create_df_with_conflicting_columns(spark, rows, EMBEDDINGS_SCHEMA),
        n_parts=3,
        rounds=0,
    )
    codes_df = compressed.codes.selectExpr(
        "vec_id", "IF(vec_id = 1, NULL, code) AS code"
    ).coalesce(1)
    rows[1]["embedding"] = None
    assert_same_rows(compressed.with_vectors(codes_df).drop("code"), rows)


def test_compress_embeddings_on_sample_data_with_null_labels(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "embeddings")
    for row in rows[::9]:
        row["label"] = None
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "embeddings.parquet")
    valid_rows, codes, errors, codebooks = compute_expected_codes(
        rows, n_parts=16, n_entries=64, length=64
    )
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors):
        error_by_label[row["label"]] += error
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    expected = (
        {"vec_id": row["vec_id"], "code": code.hex(), "error": error}
        | {"label_error": error_by_label[row["label"]], "codebooks_sha256": digest}
        for row, code, error in zip(valid_rows, codes, errors)
    )
    assert_same_rows(jobs.compress_embeddings(spark, tmp_path), expected)


def test_skips_null_vectors_and_rejects_out_of_range_values(spark):
    invalid_df = create_df_with_conflicting_columns(
        spark, [{"vec_id": 1, "embedding": None}], EMBEDDINGS_SCHEMA
    )
    assert compress_vectors(invalid_df).codes.collect() == []
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(
            create_df_with_conflicting_columns(
                spark, [{"vec_id": 1, "embedding": [1e30]}], EMBEDDINGS_SCHEMA
            )
        )


def test_encoding_new_vectors_with_saved_codebooks_matches_brute_force(spark, tmp_path):
    def create_embeddings_df(vectors):
        return create_df_with_conflicting_columns(
            spark,
            [{"vec_id": n, "embedding": v} for n, v in enumerate(vectors)],
            EMBEDDINGS_SCHEMA,
        )

    train_vectors, new_vectors = np.random.default_rng(1).normal(size=(2, 200, 6))
    trained = compress_vectors(
        create_embeddings_df(train_vectors.tolist()), n_parts=3, n_entries=9
    )
    trained.save(str(tmp_path))
    loaded = ProductCodes.load(spark, str(tmp_path))
    codes = sorted(loaded.codes.collect())
    assert codes == sorted(trained.codes.collect())
    assert codes == sorted(
        loaded.encode(create_embeddings_df(train_vectors.tolist())).collect()
    )

    new_vectors[0, 2:] = 0
    input_df = create_embeddings_df(
        [
            new_vectors[0, :2].tolist(),
            *new_vectors[1:].tolist(),
            None,
            [math.nan],
            [None],
        ]
    )
    subvectors = np.split(np.floor(256 * new_vectors).astype(int), 3, axis=1)
    assignments, errors = map(
        np.column_stack, zip(*map(nearest, subvectors, trained.codebooks))
    )
    actual = [
        (list(row.code), row.error)
        for row in sorted(loaded.encode(input_df, 300).collect())
    ]
    assert actual == list(zip(assignments.tolist(), errors.sum(axis=1).tolist()))
    assert loaded.encode(create_embeddings_df([None])).collect() == []
    for vector, error_message in (([0.0] * 7, "7 components"), ([1e9], "too large")):
        with pytest.raises(ValueError, match=error_message):
            loaded.encode(create_embeddings_df([vector]))
