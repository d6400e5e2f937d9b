"""Assign connected components from similarity join links without materializing the pairs.

The joins first collapse exact duplicates into equivalence *classes*, each with a ``digest``, its
minimum id as ``node`` and its size as ``copies``. They then compare classes in *tiles* of bounded
size. A tile returns one row per class rather than per link. Link counts sum correctly as long as
no pair of classes is compared twice.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paireval.llm.frames import ROW_POSITION, settle
from paireval.operators.basics import aggregate, project
from paireval.operators.joins import salted_join

TILE_LINKS_SCHEMA = "digest BINARY, node BIGINT, n_links BIGINT, partner BIGINT"

EDGES_PER_TASK = 1_000_000


class TileLinks:
    """Accumulates one tile's links as per-class link counts and a union-find forest."""

    def __init__(self, classes: pa.Table) -> None:
        self._classes = classes
        self._copies = classes["copies"].to_numpy()
        self._n_links = np.zeros(len(classes), np.int64)
        self._roots = np.arange(len(classes))

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Record links between classes, given by row index. Each link must be added only once."""
        np.add.at(self._n_links, src, self._copies[dst])
        np.add.at(self._n_links, dst, self._copies[src])
        self._roots = _union_find(self._roots, src, dst)

    def table(self, *extra_columns: str) -> pa.Table:
        """Return the classes that have links, as ``TILE_LINKS_SCHEMA`` plus ``extra_columns``."""
        nodes = self._classes["node"].to_numpy()
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, self._roots, nodes)
        columns = dict(
            node=nodes, n_links=self._n_links, partner=min_nodes[self._roots]
        )
        columns |= {name: self._classes[name] for name in extra_columns}
        return pa.table({"digest": self._classes["digest"], **columns}).filter(
            self._n_links > 0
        )


def assign_components(
    members: DataFrame, id_column: str, tile_links: DataFrame
) -> DataFrame:
    """Replace each member's ``digest`` with ``n_links``, ``component_id`` and ``kept``.

    Members of the same class are linked to each other. A member with a null digest has no links.
    """
    members, tile_links = settle(members), settle(tile_links)
    copies_df = project(
        members.where("digest IS NOT NULL"), "digest", node=id_column, n_links="1L"
    )
    link_counts_df = copies_df.unionByName(tile_links.drop("partner"))
    classes_df = aggregate(
        link_counts_df, ["digest"], node="min(node)", n_others="sum(n_links) - 1"
    )
    roots_df = connected_components(tile_links.select("node", "partner"))
    classes_df = classes_df.where("n_others > 0").join(roots_df, "node", "left")
    assigned_df = project(
        salted_join(members, classes_df, ["digest"], "left", spread_by=ROW_POSITION),
        [column for column in members.columns if column != "digest"],
        n_links="coalesce(n_others, 0)",
        component_id=f"coalesce(root, node, {id_column})",
    )
    return project(assigned_df, "*", kept=f"{id_column} <=> component_id")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its component's minimum id, as ``root``. The roots get no row.

    Edges, given as two id columns, are directed from the larger id to the smaller, and two steps
    alternate until they form stars. Each task runs union-find on its partition, which holds all
    outgoing edges of its nodes; then pointer jumping redirects every edge to its root's root. This
    is the small-star/large-star algorithm of Kiveris et al. (2014), and the number of iterations is
    logarithmic in component size. In-degree can be heavily skewed, so the join is salted;
    out-degree is at most one per tile or task.
    """
    src_col, dst_col = edges.columns
    edges = project(
        edges,
        node=f"greatest({src_col}, {dst_col})",
        root=f"least({src_col}, {dst_col})",
    )
    edges = edges.where("node > root")
    n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
    while True:
        edges = edges.repartition(n_tasks, "node").mapInArrow(
            _find_partition_roots, "node BIGINT, root BIGINT"
        )
        edges = settle(edges)
        endpoints_df = edges.selectExpr(
            "stack(2, node, root, root, NULL) AS (id, target)"
        )
        endpoints_df = aggregate(
            endpoints_df,
            ["id"],
            onward="min(target)",
            n_out="count(target)",
            n="count(*)",
        )
        unconverged_df = settle(
            project(endpoints_df.where("n_out > 0 AND n > 1"), "onward", root="id")
        )
        if unconverged_df.count() == 0:
            return edges
        edges = salted_join(edges, unconverged_df, ["root"], "left", spread_by="node")
        edges = project(edges, "node", root="coalesce(onward, root)")


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        ids, (src, dst) = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = ids[_union_find(np.arange(len(ids)), src, dst)]
        yield pa.record_batch({"node": ids, "root": roots}).filter(ids != roots)


def _union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find. On input and output, each entry is its set's minimum index."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
