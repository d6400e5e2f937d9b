"""Upserts into a partitioned Parquet table, at a cost proportional to the size of the change."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paireval import storage
from paireval.functions.literals import is_in
from paireval.operators.basics import (
    aggregate,
    with_columns,
    empty_frame,
    collect_bounded,
    project,
)
from paireval.operators.ordered import top_n_per_group
from paireval.sources import sinks

MERGES_PER_COMPACTION = 32

_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 4_096
_BYTES_PER_BUCKET = 256 << 20
_SMALL_FILE_BYTES = 1 << 20
_MOST_SMALL_FILES = 256

_READY, _PUBLISHED = "_READY", "_PUBLISHED"


def hash_partitioning(
    column: str, expected_bytes: int, n_buckets: int | None = None
) -> dict[str, str]:
    """Build a partition spec that hashes a key column, sized from ``expected_bytes`` by default."""
    if n_buckets is None:
        n_buckets = min(
            max(expected_bytes // _BYTES_PER_BUCKET, _FEWEST_BUCKETS), _MOST_BUCKETS
        )
    return {"bucket": f"pmod(xxhash64({column}), {n_buckets})"}


def range_partitioning(column: str, bits: int = 10) -> dict[str, str]:
    """Build a partition spec that co-locates each block of ``2 ** bits`` consecutive ids.

    Ids that are active at the same time are usually close, so a merge touches few partitions.
    """
    return {"bucket": f"pmod(shiftright({column}, {bits}), {_MOST_BUCKETS})"}


class KeyedTable:
    """A merge-on-read table that returns the row with the highest version for each key.

    Merges only append files and reads deduplicate by key, so increments are idempotent and may
    arrive in any order. Periodically a merge also compacts partitions with many superseded rows or
    small files. Always read the table through this class, since its files include superseded rows.

    ``folders`` is the partition spec of a new table: its partition columns, each an expression over
    the keys. An existing table keeps its stored spec. There must be only one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str],
        folders: Mapping[str, str],
    ) -> None:
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self.version = version
        self.folders = dict(folders)
        self._layout_file = f"{path}/_layout.json"
        self._staging = f"{path}/_staging"
        if storage.exists(spark, self._layout_file):
            self.folders = storage.read_json_file(spark, self._layout_file)
        self._folder_id = f"xxhash64({', '.join(self.folders)})"

    def read(self) -> DataFrame:
        """Return the latest row for each key. The result is empty before the first merge."""
        return self._current("true")

    def read_folders_of(self, rows: DataFrame) -> DataFrame:
        """Return the latest rows from only the partitions that ``rows`` map to."""
        partitions_df = project(
            with_columns(rows, **self.folders), id=self._folder_id
        ).distinct()
        partition_ids = collect_bounded(
            partitions_df, _MOST_BUCKETS, "the list of folders"
        )["id"].to_pylist()
        return self._current(is_in(self._folder_id, partition_ids))

    def merge(self, increment: DataFrame) -> None:
        """Upsert an increment. An interrupted merge is safe to retry."""
        if not storage.exists(self.spark, self._layout_file):
            storage.mark_managed_dir(self.spark, self.path)
            storage.write_json_file(self.spark, self._layout_file, self.folders)
        updates_df = self._placed(
            self._newest(increment.selectExpr(*self.schema.names))
        )
        updates_df.write.parquet(
            self.path, mode="append", partitionBy=list(self.folders)
        )
        if self._count_merge() % MERGES_PER_COMPACTION == 0:
            self.compact()

    def compact(self) -> None:
        """Rewrite partitions that have many small files or at least half their rows superseded.

        Overwriting a partition is not atomic, so its new content is staged first. If the overwrite
        is interrupted, the staged copy is read as part of the table until the next compaction.
        """
        for staged_path in list(self._interrupted()):
            recovered_df = self._placed(
                sinks.read(self.spark, staged_path, self.schema)
            )
            recovered_df.write.parquet(
                self.path, mode="append", partitionBy=list(self.folders)
            )
            storage.write_bytes(self.spark, f"{staged_path}/{_PUBLISHED}", b"")
        if not (partition_ids := self._wasteful_folders()):
            return
        staging_dir = storage.ScratchDir(self.spark, self._staging, "compaction")
        self._current(is_in(self._folder_id, partition_ids)).write.parquet(
            staging_dir.path
        )
        storage.write_bytes(self.spark, f"{staging_dir.path}/{_READY}", b"")
        self._publish(sinks.read(self.spark, staging_dir.path, self.schema))
        staging_dir.remove()

    def _wasteful_folders(self) -> list[int]:
        """Return the ids of the partitions that most need compaction; any others are deferred."""
        is_small_file = f"input_file_block_length() < {_SMALL_FILE_BYTES}"
        partition_stats = aggregate(
            project(
                self._stored(),
                "*",
                small_file=f"IF({is_small_file}, input_file_name(), NULL)",
            ),
            [f"{self._folder_id} AS id"],
            rows_per_key=f"count(*) / approx_count_distinct(xxhash64({', '.join(self.keys)}))",
            n_small_files="approx_count_distinct(small_file)",
        )
        waste_expr = f"greatest(rows_per_key / 2, n_small_files / {_MOST_SMALL_FILES})"
        candidates_df = project(partition_stats, "id", waste=waste_expr).where(
            "waste >= 1"
        )
        return [
            row.id
            for row in candidates_df.orderBy("waste", ascending=False).take(
                _MOST_BUCKETS
            )
        ]

    def _count_merge(self) -> int:
        """Increment the merge counter. It only schedules compaction, so it is reset if corrupt."""
        path = f"{self.path}/_merges"
        try:
            previous_count = storage.exists(self.spark, path) and int(
                storage.read_bytes(self.spark, path)
            )
        except ValueError:
            previous_count = 0
        storage.write_bytes(self.spark, path, b"%d" % (previous_count + 1))
        return previous_count + 1

    def _current(self, partition_filter: str) -> DataFrame:
        staged_dfs = (
            sinks.read(self.spark, staged_path, self.schema)
            for staged_path in self._interrupted()
        )
        dfs = [self._stored(), *(with_columns(df, **self.folders) for df in staged_dfs)]
        rows = reduce(DataFrame.unionByName, dfs).where(partition_filter)
        return self._newest(rows.selectExpr(*self.schema.names))

    def _stored(self) -> DataFrame:
        schema = with_columns(
            empty_frame(self.spark, self.schema), **self.folders
        ).schema
        return sinks.read(self.spark, self.path, schema, by=list(self.folders))

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest_first = ", ".join(f"{column} DESC" for column in self.version)
        return top_n_per_group(rows, self.keys, newest_first, 1).drop("place")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return with_columns(rows, **self.folders).hint("rebalance", *self.folders)

    def _publish(self, rows: DataFrame) -> None:
        sinks.write(
            self._placed(rows), self.path, by=list(self.folders), keep_others=True
        )

    def _interrupted(self) -> Iterator[str]:
        for name in storage.list_child_names(self.spark, self._staging):
            file_names = storage.list_child_names(self.spark, f"{self._staging}/{name}")
            if _READY in file_names and _PUBLISHED not in file_names:
                yield f"{self._staging}/{name}"


def split_into_increments(
    rows: DataFrame, arrival_column: str, n_increments: int
) -> list[DataFrame]:
    """Split rows into up to ``n_increments`` consecutive ranges of an id or timestamp column."""
    if n_increments < 1:
        raise ValueError("There must be at least one increment")
    is_timestamp = dict(rows.dtypes)[arrival_column] == "timestamp"
    to_long, from_long = (
        ("unix_micros", "timestamp_micros") if is_timestamp else ("bigint", "bigint")
    )
    first, last = rows.selectExpr(
        f"{to_long}(min({arrival_column}))", f"{to_long}(max({arrival_column}))"
    ).first()
    if first is None:
        return []
    width = (last - first) // n_increments + 1
    ranges = (
        (low, min(low + width - 1, last)) for low in range(first, last + 1, width)
    )
    return [
        rows.where(
            f"{arrival_column} BETWEEN {from_long}({low}) AND {from_long}({high})"
        )
        for low, high in ranges
    ]
