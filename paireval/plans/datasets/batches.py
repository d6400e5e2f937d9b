"""Export splits as batches for training or scoring outside the cluster."""

from pyspark.sql import DataFrame, SparkSession

from paireval.domain import CORPUS_SPLIT_KEY, LENGTH_BUDGET, TEXT_COLUMNS, TRAIN
from paireval.models.subwords import PADDING, load_vocabulary, with_encoding
from paireval.operators.basics import aggregate, run_concurrently, project
from paireval.operators.ordered import SortSpec, with_row_index_for_wide_rows
from paireval.operators.text import normalise
from paireval.sources import sinks
from paireval.sources.tables import Tables
from paireval.storage import resolve_output_dir

# Row indexes are assigned in blocks of about 2 ** 14 rows.
_BLOCK_BITS = 14


def export_model_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_batch_size: int = 32,
    evaluation_batch_size: int = 128,
    budget: int = LENGTH_BUDGET,
    seed: int = 42,
) -> DataFrame:
    """Write each split as padded batches of token ids, attention masks, segment ids and labels.

    Train is shuffled deterministically, regardless of input partitioning; other splits are ordered
    by ``pair_id``. Each batch is padded to its own longest example and written as one Parquet
    record to ``batches``, partitioned by corpus and split. Examples without a gold label go to
    ``quarantine``. Returns the examples read back from ``batches``, with their ``batch_no`` and
    ``position``.
    """
    if min(train_batch_size, evaluation_batch_size) < 1:
        raise ValueError("A batch must hold at least one example")
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, out_dir, "export_model_batches")
    vocabulary = load_vocabulary(tables.read("subword_vocab"))
    labelled_df = normalise(tables.examples(spread=True).where("gold IS NOT NULL"))
    encoded_df = with_encoding(labelled_df, vocabulary, budget)
    encoded_df = encoded_df.select(
        *CORPUS_SPLIT_KEY, "pair_id", "gold", "token_ids", "first_segment"
    )
    sort_spec = _build_sort_spec(tables.pairs([TRAIN]).count(), seed)
    indexed_df = with_row_index_for_wide_rows(encoded_df, CORPUS_SPLIT_KEY, sort_spec)

    batch_size_expr = (
        f"IF(split = '{TRAIN}', {train_batch_size}, {evaluation_batch_size})"
    )
    batches_df = aggregate(
        indexed_df,
        [*CORPUS_SPLIT_KEY, f"idx div {batch_size_expr} AS batch_no"],
        examples="sort_array(collect_list(struct(idx, pair_id, gold, token_ids, first_segment)))",
        width="max(size(token_ids))",
    )

    def pad_sequences(values: str, pad_value: str) -> str:
        padding = f"array_repeat({pad_value}, width - size(e.token_ids))"
        return f"transform(examples, e -> concat({values}, {padding}))"

    second_segment_ids = "array_repeat(1, size(e.token_ids) - e.first_segment)"
    records_df = project(
        batches_df,
        [*CORPUS_SPLIT_KEY, "batch_no"],
        pair_id="examples.pair_id",
        label="examples.gold",
        n_tokens="transform(examples, e -> size(e.token_ids))",
        input_ids=pad_sequences("e.token_ids", f"{vocabulary[PADDING]}L"),
        attention_mask=pad_sequences("array_repeat(1, size(e.token_ids))", "0"),
        token_type_ids=pad_sequences(
            f"array_repeat(0, e.first_segment), {second_segment_ids}", "0"
        ),
    )
    unlabelled_df = tables.examples().where("gold IS NULL")
    quarantine_df = project(
        unlabelled_df,
        [*CORPUS_SPLIT_KEY, "pair_id", *TEXT_COLUMNS],
        reason="'bad_label'",
    )
    saved_df, _ = run_concurrently(
        spark,
        lambda: sinks.write_and_read(
            records_df, f"{output_path}/batches", by=CORPUS_SPLIT_KEY
        ),
        lambda: sinks.write(quarantine_df, f"{output_path}/quarantine"),
    )
    tensor_cols = ["n_tokens", "input_ids", "attention_mask", "token_type_ids"]
    explode_expr = f"posexplode(arrays_zip(pair_id, label, {', '.join(tensor_cols)})) AS (position, e)"
    return saved_df.selectExpr(*CORPUS_SPLIT_KEY, "batch_no", explode_expr).select(
        *CORPUS_SPLIT_KEY,
        "e.pair_id",
        "e.label",
        "batch_no",
        "position",
        *(f"e.{c}" for c in tensor_cols),
    )


def _build_sort_spec(n_train: int, seed: int) -> SortSpec:
    """Order train by hashed ``pair_id`` and other splits by raw id, with blocks sized for each."""
    is_train = f"split = '{TRAIN}'"
    sort_key = f"IF({is_train}, xxhash64({seed}L, pair_id), pair_id)"
    unused_bits = 64 - max(n_train.bit_length() - _BLOCK_BITS, 1)
    shifts = ((max(unused_bits, 50), 40), (unused_bits, _BLOCK_BITS))
    block_exprs = (
        f"shiftright({sort_key}, IF({is_train}, {hash_shift}, {id_shift}))"
        for hash_shift, id_shift in shifts
    )
    return SortSpec((sort_key, "pair_id"), tuple(block_exprs))
