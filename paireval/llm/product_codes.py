"""Compress vectors to one byte per subvector using product quantisation (Jégou et al., 2011).

Vectors are quantised to integers and split into equal-length subvectors (parts). One codebook per
subspace is trained on all vectors with Lloyd's algorithm. Each block of a partition builds one
cover tree per subspace, and the trees are stored for reuse. In each iteration, a tree assigns whole
subtrees to centroids and emits a count and a sum per centroid, so only those aggregates are
shuffled. All arithmetic uses integers, so the result is independent of partitioning and row order.
"""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paireval import storage
from paireval.functions.numbers import is_finite
from paireval.llm.cover_tree import CoverTree
from paireval.llm.frames import settle
from paireval.llm.texts import to_binary_array, sizes_to_bounds
from paireval.operators.basics import aggregate, run_concurrently, empty_frame, project

# Maximum number of vector components in the cover trees of one block.
BLOCK_COMPONENTS = 1 << 20

_MAX_CODEBOOK_ENTRIES = 256
_IS_VALID_VECTOR = f"""size(array_compact(vector)) = size(vector) AND (
    size(vector) = 0 OR {is_finite("array_min(vector)")} AND {is_finite("array_max(vector)")}
)"""


@dataclass(frozen=True)
class ProductCodes:
    """The result of ``compress_vectors``.

    ``codes`` has the ``kept`` columns, ``code`` (one byte per subvector) and ``error``, the squared
    distance between the quantised vector and its assigned centroids. ``codebooks`` holds the
    centroids, indexed by subspace, centroid and dimension.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: float

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the vector for a code, in the original input scale."""
        centroids = self.codebooks[np.arange(len(code)), list(code)]
        return (centroids.ravel() + 0.5) / self.scale

    def with_vectors(self, codes_df: DataFrame) -> DataFrame:
        """Add an ``embedding`` column reconstructed from ``code``; a null code yields null."""
        centroids = (self.codebooks + 0.5) / self.scale

        @F.arrow_udf("ARRAY<DOUBLE>")
        def decode_codes(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            )
            vectors = centroids[
                np.arange(len(centroids)), centroid_ids.reshape(-1, len(centroids))
            ]
            sizes = pc.binary_length(codes).fill_null(0).to_numpy() * centroids.shape[2]
            return pa.ListArray.from_arrays(
                sizes_to_bounds(sizes), vectors.ravel(), mask=codes.is_null()
            )

        return codes_df.withColumn("embedding", decode_codes("code"))

    def encode(
        self, embeddings: DataFrame, block_components: int = BLOCK_COMPONENTS
    ) -> DataFrame:
        """Encode new vectors with the existing codebooks, so stored codes remain valid.

        The result has the same schema as ``codes``, and edge cases are handled as in
        ``compress_vectors``. Raises ValueError for a vector longer than the codebooks support, or
        for any vector if the codebooks were trained on empty input.
        """
        vectors_df, codes_schema = _select_valid_vectors(
            embeddings, self.codes.columns[:-2]
        )
        max_length, max_magnitude = _get_vector_bounds(vectors_df)
        if max_length is None:
            return empty_frame(vectors_df.sparkSession, codes_schema)
        n_parts, n_entries, width = self.codebooks.shape
        if not n_entries or max_length > n_parts * width:
            raise ValueError(
                f"The codebooks have no entries for vectors of {max_length} components"
            )
        grid = _QuantisationGrid(self.scale, n_parts, width)
        grid.require_room(max(max_magnitude, np.abs(self.codebooks).max() / self.scale))
        return _encode(
            _build_cover_trees(vectors_df, grid, block_components),
            self.codebooks,
            codes_schema,
        )

    def save(self, folder: str) -> None:
        """Write ``codes`` to a new subfolder, then the codebooks, which act as a commit marker."""
        self.codes.write.parquet(f"{folder}/codes")
        codebook_fields = {
            "shape": self.codebooks.shape,
            "components": self.codebooks.ravel().tolist(),
        }
        record = {"scale": self.scale, **codebook_fields}
        storage.write_json_file(
            self.codes.sparkSession, f"{folder}/codebooks.json", record
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the output of ``save``, including any codes appended since."""
        record = storage.read_json_file(spark, f"{folder}/codebooks.json")
        codebooks = np.array(record["components"], np.int64).reshape(record["shape"])
        return cls(spark.read.parquet(f"{folder}/codes"), codebooks, record["scale"])


def compress_vectors(
    embeddings: DataFrame,
    *,
    kept: Sequence[str] = ("vec_id",),
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: float = 256,
    block_components: int = BLOCK_COMPONENTS,
) -> ProductCodes:
    """Train codebooks on the ``embedding`` column and encode every vector.

    Each component ``x`` is quantised to ``floor(scale * x)``. The codebooks are initialised from
    the vectors with the smallest vec_ids. Each round assigns every subvector to its nearest
    centroid and updates each centroid to the mean of its subvectors, rounded down; centroids with
    no assignments are unchanged. A final assignment pass produces the codes.

    Rows whose vector is null or has a null or non-finite component are dropped. Vectors, including
    empty ones, are zero-padded to the maximum length, rounded up to a multiple of ``n_parts``. Ties
    go to the lowest centroid index. The codebooks are smaller if there are fewer than ``n_entries``
    vectors, and empty input produces no codes. Duplicate rows all count and are all encoded. Null
    vec_ids sort last, and equal vec_ids are ordered by vector. Only columns in ``kept`` are passed
    through. Raises ValueError if the components are large enough for the squared error to overflow
    64 bits; use a smaller scale in that case.
    """
    if n_parts < 1 or not 1 <= n_entries <= _MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"A code needs a part, and a codebook 1 to {_MAX_CODEBOOK_ENTRIES} entries"
        )
    vectors_df, codes_schema = _select_valid_vectors(embeddings, kept)
    seeds, (max_length, max_magnitude) = run_concurrently(
        vectors_df.sparkSession,
        vectors_df.orderBy(vectors_df.vec_id.asc_nulls_last(), "vector")
        .limit(n_entries)
        .toArrow,
        lambda: _get_vector_bounds(vectors_df),
    )
    if not len(seeds):
        empty_codebooks = np.zeros((n_parts, 0, 0), np.int64)
        return ProductCodes(
            empty_frame(vectors_df.sparkSession, codes_schema), empty_codebooks, scale
        )

    grid = _QuantisationGrid(
        scale, n_parts, width=max(math.ceil(max_length / n_parts), 1)
    )
    grid.require_room(max_magnitude, max_length)
    trees_df = settle(_build_cover_trees(vectors_df, grid, block_components))
    codebooks = grid.parts_of(seeds["vector"].combine_chunks())
    for _ in range(rounds):
        codebooks = _run_lloyd_iteration(trees_df, codebooks)
    return ProductCodes(_encode(trees_df, codebooks, codes_schema), codebooks, scale)


def _select_valid_vectors(
    embeddings: DataFrame, kept: Sequence[str]
) -> tuple[DataFrame, StructType]:
    """Return the valid rows as vec_id, ``kept`` and ``vector``, along with the output schema."""
    vectors_df = project(
        embeddings,
        "vec_id",
        kept=f"struct({', '.join(f'`{column}`' for column in kept)})",
        vector="CAST(embedding AS ARRAY<DOUBLE>)",
    ).where(f"vector IS NOT NULL AND {_IS_VALID_VECTOR}")
    codes_schema = (
        StructType([*vectors_df.schema["kept"].dataType])
        .add("code", "binary")
        .add("error", "long")
    )
    return vectors_df, codes_schema


def _get_vector_bounds(vectors_df: DataFrame) -> tuple[int | None, float | None]:
    """Return the maximum vector length and the maximum absolute component value."""
    max_magnitude_expr = "max(greatest(array_max(vector), -array_min(vector), 0))"
    return vectors_df.selectExpr("max(size(vector))", max_magnitude_expr).first()


@dataclass(frozen=True)
class _QuantisationGrid:
    scale: float
    n_parts: int
    width: int

    def require_room(self, magnitude: float, length: int | None = None) -> None:
        """Raise ValueError if a vector's squared error could overflow 64 bits at this magnitude."""
        length = self.n_parts * self.width if length is None else length
        if 2 * (self.scale * magnitude + 1) * math.sqrt(length) >= 2**31.5:
            raise ValueError(
                f"Components of {magnitude:g} are too large for a scale of {self.scale:g}"
            )

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        """Return the quantised subvectors, indexed by subspace, vector and dimension."""
        matrix = np.zeros((len(vectors), self.n_parts * self.width), np.int64)
        is_present = (
            np.arange(matrix.shape[1])
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[is_present] = np.floor(self.scale * vectors.flatten().to_numpy())
        return (
            matrix.reshape(len(vectors), self.n_parts, self.width).swapaxes(0, 1).copy()
        )


def _build_cover_trees(
    vectors_df: DataFrame, grid: _QuantisationGrid, block_components: int
) -> DataFrame:
    """Return one row per block with its ``kept`` columns and serialised per-subspace ``trees``."""
    rows_per_block = max(block_components // (grid.n_parts * grid.width), 1)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                block = batch.slice(start, rows_per_block)
                trees = _serialise_trees(
                    map(CoverTree.over, grid.parts_of(block["vector"]))
                )
                kept = pa.ListArray.from_arrays([0, len(block)], block["kept"])
                yield pa.record_batch({"kept": kept, "trees": [trees]})

    schema = (
        f"kept ARRAY<{vectors_df.schema['kept'].dataType.simpleString()}>, trees BINARY"
    )
    return vectors_df.select("kept", "vector").mapInArrow(build_trees, schema)


def _run_lloyd_iteration(trees_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated codebooks.

    Each task emits, and the driver collects, at most one row per codebook component.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((2, *codebooks.shape), np.int64)
        for trees in (trees for batch in batches for trees in batch["trees"]):
            for subspace, tree in enumerate(_deserialise_trees(trees.as_py())):
                tree_counts, tree_sums = tree.totals(codebooks[subspace])
                counts[subspace] += tree_counts[:, None]
                sums[subspace] += tree_sums
        indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"place": indices, "n": counts.flat[indices], "total": sums.flat[indices]}
        )

    totals_df = trees_df.select("trees").mapInArrow(
        aggregate_partition, "place BIGINT, n BIGINT, total BIGINT"
    )
    mean_expr = "(sum(total) - pmod(sum(total), sum(n))) div sum(n)"
    means = aggregate(totals_df, ["place"], mean=mean_expr).toArrow()
    updated_codebooks = codebooks.copy()
    updated_codebooks.flat[means["place"].to_numpy()] = means["mean"].to_numpy()
    return updated_codebooks


def _encode(
    trees_df: DataFrame, codebooks: np.ndarray, schema: StructType
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept, trees in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            assignments = map(
                CoverTree.codes, _deserialise_trees(trees.as_py()), codebooks
            )
            centroid_ids, errors = map(np.column_stack, zip(*assignments))
            bounds = sizes_to_bounds([len(codebooks)] * len(centroid_ids))
            codes = to_binary_array(centroid_ids.astype(np.uint8).ravel(), bounds).cast(
                pa.binary()
            )
            yield pa.record_batch(
                [*kept.values.flatten(), codes, errors.sum(axis=1)], schema.names
            )

    return trees_df.mapInArrow(encode_partition, schema)


def _serialise_trees(trees: Iterable[CoverTree]) -> bytes:
    """Serialise the trees' arrays, downcasting each to the smallest dtype that fits."""
    buffer = io.BytesIO()
    for values in (values for tree in trees for values in tree):
        np.save(buffer, values.astype(np.min_scalar_type(-np.abs(values).max() - 1)))
    return buffer.getvalue()


def _deserialise_trees(data: bytes) -> Iterator[CoverTree]:
    buffer = io.BytesIO(data)
    while buffer.tell() < len(data):
        yield CoverTree(*(np.load(buffer).astype(np.int64) for _ in CoverTree._fields))
