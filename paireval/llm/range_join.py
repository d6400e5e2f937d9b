"""Exact cosine similarity self-join of embeddings, implemented as a metric-space range join.

For unit vectors, cosine ``>= t`` is equivalent to distance ``<= r = sqrt(2 - 2t)``. Each vector is
assigned to the Voronoi cell of its nearest pivot, its *home* cell. If it has a match in another
cell, then by the triangle inequality that cell's pivot is at most ``2r`` farther away than its own,
and the boundary between the two cells is within ``r``. The vector is replicated only to such cells.
Each cell is then joined independently: home rows with home rows, and home rows with replicas. Large
cells are split into tiles.

A dense cluster of near-duplicates shows up as several nearby pivots. These are replaced by their
centroid, which gets a *core*: a cell of all vectors within ``r / 2``. Vectors in a core are linked
without pairwise comparison, so the cost is linear in the cluster size. Only vectors within
``3r / 2`` of the centroid need to be replicated to the core.

Pruning efficiency depends on the data. Clustered vectors are replicated to few cells. Vectors
spread uniformly over many dimensions are replicated to most, and the cost approaches a cross join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paireval.llm.components import TILE_LINKS_SCHEMA, TileLinks, assign_components
from paireval.llm.frames import bounded_sample, settle
from paireval.operators.basics import aggregate, collect_bounded, project
from paireval.operators.joins import lookup_join

CELL_ROWS = 2048
MAX_PIVOTS = 4096

_MIN_PIVOTS = 8
# Maximum home rows and replicas per tile, as multiples of the target cell size.
_HOME_CELLS_PER_TILE = 2
_NEIGHBOUR_CELLS_PER_TILE = 8
_ROW_BATCH_SIZE = 256
# Tolerances well above the rounding error of a cosine and of a distance derived from it.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


def link_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    cell_rows: int = CELL_ROWS,
    max_pivots: int = MAX_PIVOTS,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: vec_id, n_links (the number of other rows linked to it),
    component_id (the smallest vec_id in its connected component) and kept (whether that is its own
    vec_id). Pivots are a seeded sample of one vector per ``cell_rows``, capped at ``max_pivots``;
    the choice of pivots never affects the result.

    The threshold is inclusive. Null, empty and zero vectors, and those with a null or non-finite
    element, have no links. Vectors of different dimensions are never linked. A row with a null
    vec_id has no links, is kept and has a null component_id. Repeated rows count as duplicates of
    each other. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"The threshold must be a cosine, not {threshold}")
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))"""
    digest = f"IF({is_valid}, unhex(md5(to_json(embedding))), NULL)"
    members = settle(
        project(embeddings, "embedding", vec_id="bigint(vec_id)", digest=digest)
    )
    classes = aggregate(
        members.where("digest IS NOT NULL"),
        ["digest"],
        node="min(vec_id)",
        copies="count(*)",
        embedding="first(embedding)",
    )
    classes = settle(classes)
    n_pivots = min(max(math.ceil(classes.count() / cell_rows), _MIN_PIVOTS), max_pivots)
    pivots, n_cores = _merge_close_pivots(
        _sample_pivots(classes, n_pivots, seed), threshold
    )

    @F.arrow_udf("ARRAY<INT>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(
            assign_cells(vectors, pivots, threshold, n_cores), pa.list_(pa.int32())
        )

    def join(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    classes = settle(classes.withColumn("cells", assign_cells_udf("embedding")))
    tiles = _in_tiles(classes, cell_rows)
    links = tiles.groupBy("cell", "home_part", "other_part").applyInArrow(
        join, TILE_LINKS_SCHEMA
    )
    if n_cores:
        links = links.unionByName(_link_within_cores(classes))
    return assign_components(members.drop("embedding"), "vec_id", links)


def assign_cells(
    vectors: pa.Array, pivots: np.ndarray, threshold: float, n_cores: int = 0
) -> list[list[int]]:
    """Return each vector's home cell, followed by the cells it is replicated to.

    Pivot ``n`` has cell ``n``. If it is among the first ``n_cores``, its core is cell ``-1 - n``.
    """
    radius = math.sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE
    cell_ids = np.arange(len(pivots))
    cells_by_row = {}
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        for rows, matrix in _group_by_dimension(vectors.slice(start, _ROW_BATCH_SIZE)):
            n_dims = min(matrix.shape[1], pivots.shape[1])
            cosines = _l2_normalise(matrix)[:, :n_dims] @ pivots[:, :n_dims].T
            homes = cosines.argmax(axis=1)
            max_cosines = cosines.max(axis=1, keepdims=True)
            distances = _cosine_to_distance(cosines)
            in_range = distances <= _cosine_to_distance(max_cosines) + 2 * radius
            pivot_distances = (
                _cosine_to_distance(pivots[homes] @ pivots.T) + _DISTANCE_TOLERANCE
            )
            near_boundary = max_cosines - cosines <= radius * pivot_distances
            replica_masks = (
                in_range & near_boundary & _is_host_cell(cell_ids, homes[:, None])
            )
            for row, home, mask, dists in zip(
                rows, homes.tolist(), replica_masks, distances
            ):
                voronoi_cells = [home, *cell_ids[mask].tolist()]
                cells_by_row[start + row] = _add_core_cells(
                    voronoi_cells, dists[:n_cores], radius
                )
    return [cells_by_row[row] for row in range(len(vectors))]


def _is_host_cell(cells: np.ndarray, home: np.ndarray | int) -> np.ndarray:
    """Return a mask of the cells that accept replicas from ``home``.

    Each pair of cells replicates in one direction only, chosen by parity to balance the load.
    """
    offsets = cells - home
    return (offsets != 0) & ((offsets > 0) == (offsets % 2 == 0))


def _add_core_cells(
    cells: list[int], centroid_distances: np.ndarray, radius: float
) -> list[int]:
    """Update a vector's cell assignment to account for cores.

    A vector outside all cores is also replicated to the cores in range. A vector inside a core uses
    it as its home cell and is replicated only to other cores.
    """
    nearby_cores = np.flatnonzero(centroid_distances <= 1.5 * radius)
    if (
        not len(nearby_cores)
        or centroid_distances.min() > radius / 2 - 2 * _DISTANCE_TOLERANCE
    ):
        return [*cells, *(-1 - nearby_cores).tolist()]
    home = int(centroid_distances.argmin())
    return [-1 - home, *(-1 - nearby_cores[_is_host_cell(nearby_cores, home)]).tolist()]


def _sample_pivots(classes: DataFrame, n_pivots: int, seed: int) -> np.ndarray:
    """Sample pivots as unit vectors, zero-padded to the largest sampled dimension."""
    sample = bounded_sample(classes, "digest", n_pivots, seed)
    vectors = collect_bounded(sample, n_pivots, "the pivots")[
        "embedding"
    ].combine_chunks()
    pivots = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for rows, matrix in _group_by_dimension(vectors):
        pivots[rows, : matrix.shape[1]] = _l2_normalise(matrix)
    return pivots


def _merge_close_pivots(pivots: np.ndarray, threshold: float) -> tuple[np.ndarray, int]:
    """Merge nearby pivots into centroids; return the pivots (centroids first) and centroid count."""
    # In high dimensions, vectors at r / 2 from a centroid are roughly this far apart.
    merge_distance = math.sqrt(1 - threshold)
    centroids, singletons = [], []
    while len(pivots):
        in_cluster = np.append(
            True, _cosine_to_distance(pivots[1:] @ pivots[0]) <= merge_distance
        )
        centroid = _l2_normalise(pivots[in_cluster].sum(axis=0, keepdims=True))
        (centroids if in_cluster[1:].any() else singletons).append(centroid)
        pivots = pivots[~in_cluster]
    return np.concatenate([*centroids, *singletons, pivots]), len(centroids)


def _link_within_cores(classes: DataFrame) -> DataFrame:
    """Link all distinct vectors that share a core and dimension, as ``TILE_LINKS_SCHEMA`` rows."""
    members = project(
        classes.where("cells[0] < 0"),
        ["digest", "node", "copies"],
        core="array(cells[0], size(embedding))",
    )
    core_stats = aggregate(members, ["core"], n_rows="sum(copies)", partner="min(node)")
    members = lookup_join(members, core_stats, ["core"], spread_by="digest")
    return project(members, ["digest", "node", "partner"], n_links="n_rows - copies")


def _in_tiles(classes: DataFrame, cell_rows: int) -> DataFrame:
    """Hash-partition each cell into parts and pair each home part with every part to form tiles.

    Home parts are numbered before replica parts. In a core, they pair with replica parts only.
    """
    columns = ["digest", "node", "copies", "embedding"]
    assignments = classes.selectExpr(*columns, "posexplode(cells) AS (visit, cell)")
    part_counts = aggregate(
        assignments,
        ["cell"],
        n_home=f"ceil(count_if(visit = 0) / {_HOME_CELLS_PER_TILE * cell_rows})",
        n_visiting=f"ceil(count_if(visit > 0) / {_NEIGHBOUR_CELLS_PER_TILE * cell_rows})",
    )
    active_cells = part_counts.where("n_home > 0 AND (cell >= 0 OR n_visiting > 0)")
    # Safe to broadcast: there are at most two rows per pivot.
    assignments = assignments.join(active_cells.hint("broadcast"), "cell")
    part = "IF(visit = 0, pmod(hash(digest), n_home), n_home + pmod(hash(digest), n_visiting))"
    first_part = "IF(visit = 0 AND cell < 0, n_home, 0)"
    paired_part = (
        f"explode(sequence({first_part}, n_home + IF(visit = 0, n_visiting, 0) - 1))"
    )
    return project(
        project(project(assignments, "*", part=part), "*", met=paired_part),
        [*columns, "cell", "part"],
        home_part="least(part, met)",
        other_part="greatest(part, met)",
    )


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    home_part = tile["home_part"][0].as_py()
    other_part = tile["other_part"][0].as_py()
    links = TileLinks(tile)
    for rows, matrix in _group_by_dimension(tile["embedding"].combine_chunks()):
        unit_vectors = _l2_normalise(matrix)
        parts = tile["part"].to_numpy()[rows]
        homes = np.flatnonzero(parts == home_part)
        others = np.flatnonzero(parts == other_part)
        targets = unit_vectors[homes].T
        for start in range(0, len(others), _ROW_BATCH_SIZE):
            probes = others[start : start + _ROW_BATCH_SIZE]
            cosines = (unit_vectors[probes] @ targets).ravel()
            candidates = np.flatnonzero(cosines >= threshold - _COSINE_TOLERANCE)
            left = probes[candidates // len(homes)]
            right = homes[candidates % len(homes)]
            linked = cosines[candidates] >= threshold + _COSINE_TOLERANCE
            borderline = np.flatnonzero(~linked)
            linked[borderline] = (
                _rowwise_cosine(matrix[left[borderline]], matrix[right[borderline]])
                >= threshold
            )
            if home_part == other_part:
                linked &= left < right
            links.add(rows[left[linked]], rows[right[linked]])
    return links.table()


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and a matrix of the vectors for each distinct dimension.

    Each vector is scaled by a power of two so that squaring cannot overflow.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield rows, np.ldexp(matrix, -exponents)


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _rowwise_cosine(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity with as few rounding steps as possible."""
    squared_norm_product = np.square(matrix).sum(axis=1) * np.square(other).sum(axis=1)
    return (matrix * other).sum(axis=1) / np.sqrt(squared_norm_product)
