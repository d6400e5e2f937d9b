"""Pack token ids into sequences of multiple context lengths (based on Yao et al., 2025).

1. Each document is assigned to the smallest *tier* (context length) that fits it, so short
   documents avoid the cost of long windows. Documents longer than the largest tier are split into
   full windows and a remainder.
2. Tiers are packed from largest to smallest. Each window greedily takes the longest pieces that
   fit from its own tier, then fills the remaining space from smaller tiers. If space remains and
   no piece fits, the shortest available piece is split to fill it.
3. Within each tier, sequences are grouped into training steps in order of attention cost to
   balance the load across devices.

Stages 1 and 2 run at read time on *pools* of a few megabytes of adjacent documents, so each text is
encoded once and never shuffled. Only the first and last sequence of a pool may need padding. Steps
are assigned across all pools by a range-partitioned sort of a few numeric columns per sequence.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paireval.llm.frames import ROW_POSITION, arrow_schema, with_running_totals
from paireval.llm.tables import select_id_and_text
from paireval.llm.texts import (
    to_binary_array,
    sizes_to_bounds,
    iter_large_slices,
    spans,
)
from paireval.llm.tokenizing import Tokenizer
from paireval.operators.basics import aggregate, project
from paireval.storage import resolve_output_dir

TIERS = (1024, 2048, 4096)
POOL_MEGABYTES = 4

# Small row groups bound memory use: the Parquet reader decodes thousands of sequences per batch
# unless the row group ends first.
_ROW_GROUP_BYTES = 4 << 20
_SEQUENCE_BATCH_SIZE = 64
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = f"""tier INT, n_tokens INT, attention_cost BIGINT, ids BINARY,
    pieces ARRAY<STRUCT<{", ".join(f"{name}: BIGINT" for name in _PIECE_FIELDS)}>>"""
_SCHEDULE_COLUMNS = ("turn", "step", "device", "sequence_id")
_MODEL_INPUT_SCHEMA = """turn BIGINT, step BIGINT, device INT, sequence_id BIGINT, input_ids ARRAY<INT>,
    position_ids ARRAY<INT>, segment_ids ARRAY<INT>"""


class Piece(NamedTuple):
    """A token span of a document. ``document`` is the document's index within the pool."""

    length: int
    document: int
    start: int


@dataclass(frozen=True)
class Packing:
    """The result of ``pack_in_tiers``.

    ``sequences`` has the columns sequence_id (unique but not consecutive), tier, n_tokens, ``ids``
    (little-endian uint32, unpadded), ``pieces`` (the document spans that make up ``ids``) and
    attention_cost (the sum of squared piece lengths).
    """

    sequences: DataFrame
    tiers: Sequence[int]

    @classmethod
    def load(
        cls, spark: SparkSession, out_dir: str, tiers: Sequence[int] = TIERS
    ) -> Self:
        """Load ``pack_in_tiers`` output written with these tiers. Step assignments are unchanged."""
        reader = spark.read.schema(f"{_SEQUENCE_SCHEMA}, sequence_id BIGINT")
        return cls(reader.parquet(f"{out_dir}/sequences"), sorted(set(tiers)))

    def pieces(self) -> DataFrame:
        """Return one row per piece: doc_id, start, length, doc_tokens, offset, sequence_id, ids."""
        pieces_df = project(self.sequences, ["inline(pieces)", "sequence_id", "ids"])
        ids_expr = f"substring(ids, int({_TOKEN_ID_DTYPE.itemsize} * offset + 1), int({_TOKEN_ID_DTYPE.itemsize} * length))"
        return project(pieces_df, [*_PIECE_FIELDS, "sequence_id"], ids=ids_expr)

    def steps(self, n_devices: int = 8, seed: int = 0) -> DataFrame:
        """Return tier, attention_cost, ``step``, ``device`` and ``turn`` for each sequence_id.

        Each step uses a single tier and gives each device a token budget equal to the largest
        tier; only a tier's last step may be partial. Steps are numbered from 0 in order of tier
        and cost, with ties broken by sequence_id. Sorting by ``turn`` randomizes the step order
        and interleaves the tiers.
        """
        if n_devices < 1:
            raise ValueError("A step needs at least one device")
        costs_df = self.sequences.select("sequence_id", "tier", "attention_cost")
        tier_counts = dict(costs_df.groupBy("tier").count().collect())
        if unknown_tiers := sorted(tier_counts.keys() - self.tiers):
            raise ValueError(
                f"The sequences were packed with further tiers: {unknown_tiers}"
            )
        layouts, n_sequences, n_steps = [], 0, 0
        for tier in self.tiers:
            count = tier_counts.get(tier, 0)
            per_step = n_devices * (self.tiers[-1] // tier)
            layout = f"{n_sequences}L AS ahead, {n_steps}L AS first_step, {per_step} AS per_step"
            layouts.append(f"{tier}, struct({layout})")
            n_sequences = n_sequences + count
            n_steps = n_steps + math.ceil(count / per_step)

        ranked_df = with_running_totals(
            costs_df, ["tier", "attention_cost", "sequence_id"], rank="1L"
        )
        ranked_df = project(ranked_df, "*", layout=f"map({', '.join(layouts)})[tier]")
        # Assign devices in snake order to balance the remaining cost differences within a step.
        slot_expr = f"(rank - layout.ahead) % layout.per_step % {2 * n_devices}"
        steps_df = project(
            ranked_df,
            costs_df.columns,
            step="layout.first_step + (rank - layout.ahead) div layout.per_step",
            device=f"int(least({slot_expr}, {2 * n_devices - 1} - {slot_expr}))",
        )
        return project(steps_df, "*", turn=f"xxhash64({seed}, step)")

    def waste(self, n_devices: int = 8) -> DataFrame:
        """Return n_steps, n_sequences, n_tokens and two overhead ratios for each non-empty tier.

        ``padding`` is the fraction of window positions without a token. ``waiting`` is the fraction
        of step time that devices spend waiting for the slowest one, estimated from attention cost.
        """
        sizes_df = self.sequences.select("sequence_id", "n_tokens")
        scheduled_df = project(
            self.steps(n_devices).join(sizes_df, "sequence_id"), "*", n_sequences="1L"
        )
        sum_exprs = {name: f"sum({name})" for name in ("n_sequences", "n_tokens")}
        cost_expr = "double(sum(attention_cost))"
        per_device_df = aggregate(
            scheduled_df, ["tier", "step", "device"], **sum_exprs, cost=cost_expr
        )
        per_step_df = aggregate(
            per_device_df,
            ["tier", "step"],
            **sum_exprs,
            cost="sum(cost)",
            slowest="max(cost)",
        )
        return aggregate(
            per_step_df,
            ["tier"],
            n_steps="count(*)",
            **sum_exprs,
            padding="1 - sum(n_tokens) / (tier * sum(n_sequences))",
            waiting=f"1 - sum(cost) / ({n_devices} * sum(slowest))",
        )

    def model_inputs(
        self,
        pad_id: int,
        n_devices: int = 8,
        seed: int = 0,
        *,
        after_turn: int | None = None,
    ) -> DataFrame:
        """Return training inputs for each sequence, sorted by turn, step, device and sequence_id.

        ``input_ids`` are padded to the tier length. ``position_ids`` restart at 0 for each piece,
        and ``segment_ids`` number the pieces from 1 so that attention can be masked across them.
        Both are 0 at padding positions. Only the packed ids are shuffled; the arrays are built
        afterwards. To resume training, pass the last completed turn as ``after_turn``.
        """
        steps_df = self.steps(n_devices, seed).select(*_SCHEDULE_COLUMNS)
        if after_turn is not None:
            steps_df = steps_df.where(steps_df.turn > after_turn)
        scheduled_df = self.sequences.join(steps_df, "sequence_id")
        return scheduled_df.orderBy(*_SCHEDULE_COLUMNS).mapInArrow(
            partial(_to_model_inputs, pad_id), _MODEL_INPUT_SCHEMA
        )


def pack_in_tiers(
    documents: DataFrame,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    pool_megabytes: int = POOL_MEGABYTES,
    out_dir: str | None = None,
) -> Packing:
    """Tokenize each text, append ``end_id``, and pack every token into exactly one sequence.

    Sequences are written as Parquet to a new ``sequences`` directory under ``out_dir``, or under
    the shared directory by default. Only documents stored near each other are packed together, so
    shuffle the corpus first if it is sorted by topic.

    A null or empty text yields only ``end_id``, and long texts are not truncated. Among pieces of
    equal length, the last is packed first. Duplicate rows are packed separately, and doc_id may be
    null. Other columns are ignored. Empty input produces no sequences.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1:
        raise ValueError("Packing needs a tier, and each must have room for a token")
    spark = documents.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    output_schema = arrow_schema(_SEQUENCE_SCHEMA)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in iter_large_slices(batches, pool_megabytes):
            yield pa.record_batch(
                _pack_pool(pool, broadcast_tokenizer.value, end_id, tiers),
                output_schema,
            )

    sequences_df = select_id_and_text(documents).mapInArrow(pack, _SEQUENCE_SCHEMA)
    sequences_df = project(sequences_df, "*", sequence_id=ROW_POSITION)
    path = f"{resolve_output_dir(spark, out_dir, 'pack_in_tiers')}/sequences"
    sequences_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return Packing(spark.read.schema(sequences_df.schema).parquet(path), tiers)


def plan_pool(sizes: Sequence[int], tiers: Sequence[int]) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence, given document sizes. ``tiers`` must be ascending."""
    queues: list[list[Piece]] = [[] for _ in tiers]

    def enqueue(piece: Piece) -> None:
        insort(queues[bisect_left(tiers, piece.length)], piece)

    for doc_index, size in enumerate(sizes):
        for start in range(0, size, tiers[-1]):
            enqueue(Piece(min(size - start, tiers[-1]), doc_index, start))

    # Put unavoidable padding in the first (largest) window, where its relative overhead is lowest.
    padding = -sum(sizes) % tiers[0]
    for tier, tier_queue in zip(reversed(tiers), reversed(queues)):
        while tier_queue:
            sequence = []
            remaining = tier - padding
            padding = 0
            for queue in reversed(queues):
                while n_fitting := bisect_left(queue, (remaining + 1,)):
                    sequence.append(queue.pop(n_fitting - 1))
                    remaining -= sequence[-1].length
            if remaining and any(queues):
                length, doc_index, start = next(filter(None, queues)).pop(0)
                sequence.append(Piece(remaining, doc_index, start))
                enqueue(Piece(length - remaining, doc_index, start + remaining))
            yield sequence


def _to_model_inputs(
    pad_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in pa.table(batch).to_batches(_SEQUENCE_BATCH_SIZE):
            bounds = sizes_to_bounds(rows["tier"].to_numpy())
            lengths = rows["pieces"].flatten().field("length").to_numpy()
            n_pieces = rows["pieces"].value_lengths().to_numpy()
            inputs = np.zeros((3, bounds[-1]), np.int32)
            inputs[0] = pad_id
            inputs[:, spans(bounds[:-1], rows["n_tokens"].to_numpy())] = (
                np.frombuffer(b"".join(rows["ids"].to_pylist()), _TOKEN_ID_DTYPE),
                spans(np.zeros_like(lengths), lengths),
                np.repeat(spans(np.ones_like(n_pieces), n_pieces), lengths),
            )
            list_arrays = (
                pa.ListArray.from_arrays(bounds, values) for values in inputs
            )
            names = [*_SCHEDULE_COLUMNS, "input_ids", "position_ids", "segment_ids"]
            yield pa.record_batch(
                [*rows.select(_SCHEDULE_COLUMNS).columns, *list_arrays], names
            )


def _pack_pool(
    pool: pa.RecordBatch, tokenizer: Tokenizer, end_id: int, tiers: Sequence[int]
) -> dict[str, pa.Array | np.ndarray]:
    encoded = tokenizer.encode(pool["text"])
    ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
    sizes = encoded.sizes() + 1

    plan = list(plan_pool(sizes.tolist(), tiers))
    lengths, doc_indices, starts = np.array(
        [piece for sequence in plan for piece in sequence]
    ).T
    piece_bounds = sizes_to_bounds([*map(len, plan)])
    token_bounds = sizes_to_bounds(lengths)
    bounds = token_bounds[piece_bounds]
    offsets = token_bounds[:-1] - np.repeat(bounds[:-1], np.diff(piece_bounds))
    piece_columns = [
        pool["doc_id"].take(doc_indices),
        starts,
        lengths,
        sizes[doc_indices],
        offsets,
    ]
    pieces = pa.StructArray.from_arrays(piece_columns, _PIECE_FIELDS)
    pool_starts = sizes_to_bounds(sizes)[doc_indices] + starts
    packed = np.concatenate(
        [ids[start : start + length] for start, length in zip(pool_starts, lengths)]
    )
    return {
        "tier": np.take(tiers, np.searchsorted(tiers, np.diff(bounds))),
        "n_tokens": np.diff(bounds),
        "attention_cost": np.add.reduceat(lengths**2, piece_bounds[:-1]),
        "ids": to_binary_array(packed.view(_TOKEN_ID_DTYPE), bounds),
        "pieces": pa.ListArray.from_arrays(piece_bounds, pieces),
    }
