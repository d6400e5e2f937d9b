"""Helpers to read the corpus tables in a data directory and select the columns operators need.

* ``documents``: doc_id, text, lang, source, n_chars
* ``labels``: doc_id, quality and toxic (each 0 or 1), for a subset of the documents
* ``embeddings``: vec_id, embedding, label
* ``pages``: page_id, url, html
"""

from pyspark.sql import DataFrame, SparkSession

from paireval import storage
from paireval.operators.basics import aggregate, project

N_FOLDS = 5
FOLD = f"crc32(CAST(doc_id AS STRING)) % {N_FOLDS}"

_MIN_BYTES_PER_TASK = 1 << 20
_MIN_FILE_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if the scan has too few splits to use the cores."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    size_bytes = storage.size_in_bytes(spark, path)
    n_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(n_tasks)
        if n_tasks > size_bytes // _MIN_FILE_SPLIT_BYTES + 1
        else df
    )


def select_id_and_text(documents: DataFrame, /, **exprs: str) -> DataFrame:
    """Select doc_id, text (null becomes empty) and any extra columns given as SQL expressions."""
    return project(
        documents, doc_id="bigint(doc_id)", text="coalesce(string(text), '')", **exprs
    )


def get_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one (doc_id, label) row per document labelled 0 or 1, dropping conflicting labels."""
    valid_labels = labels.where(f"doc_id IS NOT NULL AND `{column}` IN (0, 1)")
    valid_labels = project(
        valid_labels, doc_id="bigint(doc_id)", label=f"int(`{column}`)"
    )
    label_ranges = aggregate(
        valid_labels, ["doc_id"], lowest="min(label)", highest="max(label)"
    )
    return project(label_ranges.where("lowest = highest"), "doc_id", label="lowest")
