"""Count keys such as words or shingles over a corpus, and join per-key values back to the texts.

A corpus has too many distinct keys to broadcast and too many occurrences to shuffle individually.
Instead, documents are partitioned into *blocks*, and the key space into as many *shards*. Each
block pre-aggregates its keys and sends each shard one *cell*: a packed row of the keys in that
shard's range. A shard sums its cells and can return the values for each cell's keys. Even a hot key
is sent only once per block, so a shard receives about as much data as a block sends.

Cells shrink as the number of blocks grows, until each is an ordinary single-key row. Tasks process
all their cells at once, so small cells only add shuffle volume. Beyond a few terabytes, a larger
``block_bytes`` reduces that overhead; a task needs about ten times the block size in memory.

``BlockKeyCounts`` hash-partitions the texts twice, once to count and once to look up values, and
normally materialises nothing. Models that need a value for every key use ``score_jointly``, which
shuffles the texts only once.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from paireval.llm.frames import (
    ROW_POSITION,
    arrow_schema,
    group_by_partition_id,
    settle,
)
from paireval.llm.tables import select_id_and_text
from paireval.llm.texts import (
    ROW_BYTES,
    SLICE_BYTES,
    Ragged,
    sizes_to_bounds,
    unique_counts,
    distinct,
    run_starts,
    iter_slices,
)
from paireval.operators.basics import aggregate, project

BLOCK_BYTES = 8 << 20
# Larger blocks greatly reduce shuffle volume when every key is looked up and most keys repeat.
LARGE_BLOCK_BYTES = 16 << 20

# Maximum fraction of a block that duplicates of one row may occupy before rows are salted.
_MAX_DUPLICATE_FRACTION = 1 / 4

_CELL_SCHEMA = "block INT, shard INT, keys BINARY, counts BINARY"
_LOOKUP_RESULT_SCHEMA = "block INT, keys BINARY, found BINARY"
# ``content`` is a compressed Arrow table: a slice of a block's rows, or its cells for one model.
_ROWS_AND_CELLS_SCHEMA = "block BIGINT, has_rows BOOLEAN, content BINARY"
_MODEL_CELL_SCHEMA = "block BIGINT, shard INT, keys BINARY, counts BINARY, model INT"

# Returns the keys of a document batch, uniformly distributed over uint64, and their counts. A key
# with a count of 0 is used only for lookups.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
# Returns the value for each key, or 0 if the key is missing.
ValueLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BlockKeyCounts:
    """Documents partitioned into blocks, with each block's key counts packed into cells."""

    blocks: GroupedData
    cells: DataFrame
    n_shards: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        extract_keys: KeyExtractor,
        block_bytes: int = BLOCK_BYTES,
    ) -> Self:
        """Partition documents into blocks and count the keys in each block.

        ``documents`` must have doc_id and a non-null text, and may have other columns.
        """
        docs_with_block, n_shards = _assign_blocks(documents, block_bytes)
        blocks = group_by_partition_id(docs_with_block, "block", n_shards)

        def count_block(block: pa.Table) -> pa.Table:
            keys, counts = map(
                np.concatenate, zip(*map(extract_keys, iter_slices(block.to_batches())))
            )
            keys, counts = _sum_by_key(keys, counts, np.uint32)
            return _cells(block["block"][0].as_py(), keys, counts, n_shards)

        return cls(blocks, blocks.applyInArrow(count_block, _CELL_SCHEMA), n_shards)

    def totals(self, at_least: int) -> DataFrame:
        """Return each ``key`` and its corpus-wide count ``n``, where ``n >= at_least``."""

        def sum_shard(cells: pa.Table) -> pa.Table:
            keys, _ = _decode_byte_planes(cells["keys"], np.uint64)
            counts, _ = _decode_byte_planes(cells["counts"], np.uint32)
            keys, totals = _sum_by_key(keys, counts, np.int64)
            is_frequent = totals >= at_least
            return pa.table(
                {"key": keys[is_frequent].view(np.int64), "n": totals[is_frequent]}
            )

        shards = group_by_partition_id(self.cells, "shard", self.n_shards)
        return shards.applyInArrow(sum_shard, "key BIGINT, n BIGINT")

    def read_with(
        self,
        values: DataFrame,
        map_batch: Callable[[pa.RecordBatch, ValueLookup], dict],
        schema: str,
    ) -> DataFrame:
        """Make a second pass over the documents with a lookup table of one ``value`` per ``key``.

        ``map_batch`` takes a document batch and a lookup function, and returns columns by name.
        """
        output_schema = arrow_schema(schema)

        def map_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
            key_index = pd.Index(
                _decode_byte_planes(lookup_results["keys"], np.uint64).values
            )
            # Missing keys get index -1, which selects the appended default of 0.
            found = np.append(
                _decode_byte_planes(lookup_results["found"], np.float64).values, 0.0
            )

            def lookup_values(query_keys: np.ndarray) -> np.ndarray:
                return found[key_index.get_indexer(query_keys)]

            results = (
                map_batch(batch, lookup_values)
                for batch in iter_slices(block.to_batches())
            )
            return pa.concat_tables(
                pa.table(result, schema=output_schema) for result in results
            )

        shard_expr = (
            f"int(shiftright(shiftrightunsigned(key, 32) * {self.n_shards}, 32))"
        )
        lookup = project(values, "key", value="double(value)", shard=shard_expr)
        requests, lookup = (
            group_by_partition_id(df, "shard", self.n_shards)
            for df in (self.cells, lookup)
        )
        lookup_results = requests.cogroup(lookup).applyInArrow(
            _lookup_sparse_values, _LOOKUP_RESULT_SCHEMA
        )
        cogrouped = self.blocks.cogroup(
            group_by_partition_id(lookup_results, "block", self.n_shards)
        )
        return cogrouped.applyInArrow(map_block, schema)


class FittedCountModel(NamedTuple):
    """A ``value`` per ``key``, and a function mapping each text's key values to output columns."""

    values: DataFrame
    score: Callable[[Ragged], dict]
    schema: str


class CountModel(NamedTuple):
    """A per-text key extractor and a function that fits a model to each ``key``'s total ``n``.

    Keys must be uniformly distributed over uint64.
    """

    keys_of: Callable[[pa.Array], Ragged]
    fit: Callable[[DataFrame], FittedCountModel]


def score_jointly(
    documents: DataFrame,
    models: Sequence[CountModel],
    *,
    learn_from: str = "true",
    block_bytes: int = LARGE_BLOCK_BYTES,
) -> DataFrame:
    """Fit models on the rows matching the SQL predicate ``learn_from``, then score every document.

    Returns doc_id and the output columns of all models. A single pass counts keys for every model.
    Blocks are runs of consecutive rows, stored compressed and shuffled once to be cogrouped with
    their lookup results. Those results omit the keys, since each block can recompute its own.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and rows with a
    null doc_id are each counted and scored. A null predicate is treated as false. Other columns are
    ignored, and empty input produces empty output.
    """
    documents = select_id_and_text(documents, learn=f"({learn_from}) IS TRUE")
    (total_bytes,) = documents.selectExpr(
        f"nvl(sum(octet_length(text) + {ROW_BYTES}L), 1)"
    ).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(total_bytes / block_bytes),
        min(parallelism, total_bytes // SLICE_BYTES),
    )
    key_extractors = [model.keys_of for model in models]
    count_keys = partial(
        _emit_rows_and_cells,
        key_extractors,
        block_bytes,
        n_shards,
        arrow_schema(_ROWS_AND_CELLS_SCHEMA),
    )
    stored = settle(
        documents.coalesce(n_shards).mapInArrow(count_keys, _ROWS_AND_CELLS_SCHEMA)
    )

    cells = stored.where("NOT has_rows").mapInArrow(
        _deserialise_batches, _MODEL_CELL_SCHEMA
    )
    shards = group_by_partition_id(cells, "shard", n_shards)
    totals = settle(
        shards.applyInArrow(_sum_counts_by_model, "model INT, key BIGINT, n BIGINT")
    )
    fitted_models = [
        model.fit(totals.where(f"model = {i}").drop("model"))
        for i, model in enumerate(models)
    ]
    shard_expr = f"int(shiftright(shiftrightunsigned(key, 32) * {n_shards}, 32))"
    value_dfs = (
        project(
            fitted.values,
            "key",
            value="double(value)",
            model=str(model_id),
            shard=shard_expr,
        )
        for model_id, fitted in enumerate(fitted_models)
    )
    lookup = group_by_partition_id(
        reduce(DataFrame.union, value_dfs), "shard", n_shards
    )
    cogrouped = group_by_partition_id(cells.drop("counts"), "shard", n_shards).cogroup(
        lookup
    )
    lookup_results = cogrouped.applyInArrow(
        _lookup_dense_values, "block BIGINT, model INT, shard INT, found BINARY"
    )

    texts = stored.where("has_rows")
    partition_expr, n_partitions = _block_partition_mapping(texts)
    # Both sides derive from one DataFrame; re-alias the columns to avoid self-join ambiguity.
    sides = (
        project(df.toDF(*df.columns), "*", seat=partition_expr)
        for df in (texts, lookup_results)
    )
    sides = [group_by_partition_id(df, "seat", n_partitions) for df in sides]
    schema = ", ".join(["doc_id BIGINT", *(fitted.schema for fitted in fitted_models)])
    output_schema = arrow_schema(schema)
    scorers = [fitted.score for fitted in fitted_models]

    def score_block(block: pa.Table, block_lookups: pa.Table) -> pa.Table:
        batches = list(_deserialise_batches(block.to_batches()))
        results = [{"doc_id": batch["doc_id"]} for batch in batches]
        for model_id, (extract_keys, score) in enumerate(zip(key_extractors, scorers)):
            found = _decode_byte_planes(
                _filter_by_model(block_lookups, model_id).sort_by("shard")["found"],
                np.float64,
            )
            for result, values in zip(
                results, _iter_slice_values(batches, extract_keys, found.values)
            ):
                result.update(score(values))
        return pa.concat_tables(
            pa.table(result, schema=output_schema) for result in results
        )

    return sides[0].cogroup(sides[1]).applyInArrow(score_block, schema)


def _block_partition_mapping(blocks: DataFrame) -> tuple[str, int]:
    """Return SQL mapping each block to a small, unique partition ID, and the partition count."""
    partition = "shiftright(block, 32)"
    offset = f"(block & {(1 << 32) - 1}L)"
    bound_exprs = (f"nvl(max({expr}), 0) + 1" for expr in (partition, offset))
    n_partitions, n_offsets = blocks.selectExpr(*bound_exprs).first()
    return f"int({offset} * {n_partitions} + {partition})", n_offsets * n_partitions


def _emit_rows_and_cells(
    keyings: Sequence[Callable[[pa.Array], Ragged]],
    block_bytes: int,
    n_shards: int,
    fields: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, slices in enumerate(
        _group_slices_into_blocks(iter_slices(batches), block_bytes), first_block_id
    ):
        for batch in slices:
            yield pa.record_batch(
                [[block_id], [True], [_serialise_batch(batch)]], schema=fields
            )
        for model_id, extract_keys in enumerate(keyings):
            keys, counts = map(
                np.concatenate,
                zip(*(_count_training_keys(batch, extract_keys) for batch in slices)),
            )
            cells = _cells(0, *_sum_by_key(keys, counts, np.uint32), n_shards)
            cells = cells.set_column(
                0, "block", [np.full(len(cells), block_id, np.int64)]
            )
            cells = cells.append_column(
                "model", [np.full(len(cells), model_id, np.int32)]
            )
            yield pa.record_batch(
                [[block_id], [False], [_serialise_batch(cells)]], schema=fields
            )


def _group_slices_into_blocks(
    slices: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive slices into blocks, closing each block once it reaches ``block_bytes``."""
    block, n_bytes = [], 0
    for batch in slices:
        block.append(batch)
        if (
            n_bytes := n_bytes + batch["text"].nbytes + ROW_BYTES * len(batch)
        ) >= block_bytes:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def _serialise_batch(batch: pa.RecordBatch | pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_batches(stored: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in (content for batch in stored for content in batch["content"]):
        yield from pa.ipc.open_stream(content.as_py())


def _count_training_keys(
    batch: pa.RecordBatch, extract_keys: Callable[[pa.Array], Ragged]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's keys and counts; keys from non-training rows are included with count 0."""
    keys = extract_keys(batch["text"])
    is_train = np.repeat(batch["learn"].to_numpy(zero_copy_only=False), keys.sizes())
    (train_keys, counts), lookup_keys = unique_counts(keys.values[is_train]), distinct(
        keys.values[~is_train]
    )
    return np.concatenate([train_keys, lookup_keys]), np.pad(
        counts, (0, len(lookup_keys))
    )


def _filter_by_model(table: pa.Table, model_id: int) -> pa.Table:
    return table.filter(table["model"].to_numpy() == model_id)


def _sum_counts_by_model(cells: pa.Table) -> pa.Table:
    totals = []
    for model_id in distinct(cells["model"].to_numpy()):
        model_cells = _filter_by_model(cells, model_id)
        keys = _decode_byte_planes(model_cells["keys"], np.uint64)
        counts = _decode_byte_planes(model_cells["counts"], np.uint32)
        keys, n = _sum_by_key(keys.values, counts.values, np.int64)
        totals.append(
            {"model": np.full(len(n), model_id), "key": keys.view(np.int64), "n": n}
        )
    return pa.concat_tables(map(pa.table, totals))


def _lookup_dense_values(cells: pa.Table, known: pa.Table) -> pa.Table:
    """Return the values for all keys of each cell in a shard, in key order; 0 for missing keys."""
    results = []
    for model_id in distinct(cells["model"].to_numpy()):
        model_cells = _filter_by_model(cells, model_id)
        values = _filter_by_model(known, model_id)
        query_keys = _decode_byte_planes(model_cells["keys"], np.uint64)
        indices = pd.Index(values["key"].to_numpy().view(np.uint64)).get_indexer(
            query_keys.values
        )
        found = _encode_byte_planes(
            np.append(values["value"].to_numpy(), 0.0)[indices], query_keys.bounds
        )
        results.append(
            model_cells.select(["block", "model", "shard"]).append_column(
                "found", found
            )
        )
    return pa.concat_tables(results)


def _iter_slice_values(
    slices: Sequence[pa.RecordBatch],
    extract_keys: Callable[[pa.Array], Ragged],
    values: np.ndarray,
) -> Iterator[Ragged]:
    """Yield each slice's key values, given ``values`` for the block's sorted distinct keys."""
    slice_codes, slice_uniques = [], []
    for keys in (extract_keys(batch["text"]) for batch in slices):
        codes, uniques = pd.factorize(keys.values)
        slice_codes.append(Ragged(codes.astype(np.int32), keys.bounds))
        slice_uniques.append(uniques)
    sorted_keys = pd.Index(distinct(np.concatenate(slice_uniques)))
    for (codes, bounds), uniques in zip(slice_codes, slice_uniques):
        yield Ragged(values[sorted_keys.get_indexer(uniques)][codes], bounds)


def _assign_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with a ``block`` column that is stable across passes, and block count.

    A row hash is stable without materialisation, but sends duplicate rows to the same block. If
    that would cause skew, the hash is salted with the row position and the result is materialised.
    """
    row_hash = "xxhash64(doc_id, text)"
    row_size = f"octet_length(text) + {ROW_BYTES}L"
    sizes = aggregate(
        documents, [row_hash], total=f"sum({row_size})", once=f"max({row_size})"
    )
    total_bytes, max_duplicate_bytes = sizes.selectExpr(
        "nvl(sum(total), 1)", "nvl(max(total - once), 0)"
    ).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(parallelism, total_bytes // SLICE_BYTES),
    )
    if n_blocks == 1 or max_duplicate_bytes <= block_bytes * _MAX_DUPLICATE_FRACTION:
        return (
            project(documents, "*", block=f"int(pmod({row_hash}, {n_blocks}))"),
            n_blocks,
        )
    salted_block = f"int(pmod(xxhash64({row_hash}, {ROW_POSITION}), {n_blocks}))"
    return settle(project(documents, "*", block=salted_block)), n_blocks


def _cells(
    block_id: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Split a block's sorted keys and their counts into cells at the shard boundaries."""
    shards = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
    starts = run_starts(shards)
    bounds = np.append(starts, len(keys))
    return pa.table(
        {
            "block": np.full(len(starts), block_id, np.int32),
            "shard": shards[starts],
            "keys": _encode_byte_planes(keys, bounds),
            "counts": _encode_byte_planes(counts, bounds),
        }
    )


def _lookup_sparse_values(cells: pa.Table, known: pa.Table) -> pa.Table:
    """Return the matched keys and values for each cell in a shard, omitting cells with no match."""
    query_keys = _decode_byte_planes(cells["keys"], np.uint64)
    indices = pd.Index(known["key"].to_numpy().view(np.uint64)).get_indexer(
        query_keys.values
    )
    hits = np.flatnonzero(indices >= 0)
    bounds = np.searchsorted(hits, query_keys.bounds)
    columns = {
        "block": cells["block"],
        "keys": _encode_byte_planes(query_keys.values[hits], bounds),
        "found": _encode_byte_planes(known["value"].to_numpy()[indices[hits]], bounds),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts, dtype=dtype)


def _encode_byte_planes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each list as byte planes (all first bytes, then all second, ...) for compression."""
    byte_matrix = values.view(np.uint8).reshape(-1, values.itemsize)
    encoded = np.empty(values.nbytes, np.uint8)
    for plane, positions in enumerate(_iter_byte_positions(bounds, values.itemsize)):
        encoded[positions] = byte_matrix[:, plane]
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(encoded)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _decode_byte_planes(cells: pa.ChunkedArray, dtype: type) -> Ragged:
    itemsize = np.dtype(dtype).itemsize
    cells = cells.cast(pa.large_binary()).combine_chunks()
    bounds = sizes_to_bounds(pc.binary_length(cells).to_numpy() // itemsize)
    cell_list = pa.ListArray.from_arrays([0, len(cells)], cells)
    (joined,) = pc.binary_join(cell_list, pa.scalar(b"", cells.type))
    encoded = np.frombuffer(joined.as_buffer(), np.uint8)
    byte_matrix = np.empty((bounds[-1], itemsize), np.uint8)
    for plane, positions in enumerate(_iter_byte_positions(bounds, itemsize)):
        byte_matrix[:, plane] = encoded[positions]
    return Ragged(byte_matrix.ravel().view(dtype), bounds)


def _iter_byte_positions(bounds: np.ndarray, itemsize: int) -> Iterator[np.ndarray]:
    """For each byte plane, yield the position of every value's byte in the encoded buffer."""
    sizes = np.diff(bounds)
    positions = np.arange(bounds[-1]) + np.repeat(bounds[:-1] * (itemsize - 1), sizes)
    strides = np.repeat(sizes.astype(np.int32), sizes)
    for _ in range(itemsize):
        yield positions
        positions += strides
