"""Core DataFrame helpers: named SQL expressions, checkpointing, caching and bounded collects."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paireval.storage import get_shared_dir

Record = dict[str, Any]

_RECORDS_PER_BATCH = 256


class TooManyRowsError(ValueError):
    """Raised when a DataFrame has too many rows to collect to the driver."""


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as ``name="SQL expression"``."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def project(
    rows: DataFrame, kept: str | Sequence[str] = (), /, **columns: str
) -> DataFrame:
    """Select the ``kept`` columns (or ``"*"``) plus new ones given as ``name="SQL expression"``."""
    kept = [kept] if isinstance(kept, str) else kept
    return rows.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the keys and compute measures, each given as ``name="SQL aggregate"``."""
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in measures.items()]
    return rows.groupBy(*map(F.expr, keys)).agg(*columns)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimiser can prune from a plan."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
        for field in spark_schema
    }
    return project(spark.range(0).limit(0), **null_columns)


def local_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, ignoring keys that are not in the schema."""
    spark_schema = StructType.fromDDL(schema)
    if not rows:
        return empty_frame(spark, spark_schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame of bounded size as an Arrow table; raise if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(
            f"Too many rows in {description}: at most {max_rows:,} are supported"
        )
    return table


def map_records(
    rows: DataFrame, func: Callable[[Iterator[Record]], Iterator[Record]], schema: str
) -> DataFrame:
    """Stream each partition's records through ``func``, for row-wise work such as file I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _RECORDS_PER_BATCH)
            for record in batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
        )
        for output_records in batched(func(records), _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_records, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
