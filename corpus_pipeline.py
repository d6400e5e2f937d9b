"""Pipeline from a raw corpus to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` table. Every stage except the last preserves its input columns, whatever their
names. Texts are processed in full, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from paireval.llm.jaccard import drop_near_duplicates, link_documents
from paireval.llm.jobs import SOURCE_WEIGHTS
from paireval.llm.mixing import mix_sources
from paireval.llm.packing import pack_best_fit
from paireval.llm.quality import fit_quality_model
from paireval.llm.tables import read_table
from paireval.llm.toxicity import fit_toxicity_model
from paireval.storage import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier scores below 0.5.

    Null text is treated as empty, and null metadata as a distinct value. Duplicate rows are either
    all kept or all dropped. If there are no usable labels, all rows are kept.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the n-gram toxicity classifier scores 0.5 or higher.

    Only the text is scored, and null is treated as empty. Duplicate rows are either all kept or
    all dropped. If there are no usable labels, all rows are kept.
    """
    return fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster of exact and near duplicates.

    Rows with no words or a null doc_id belong to no cluster and are kept. Identical rows are
    reduced to one.
    """
    return drop_near_duplicates(docs, link_documents(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning each document zero to three times.

    The copy that reaches a source's word target is truncated at that word. A null source is treated
    as a separate source. Rows with no words are dropped. Duplicate rows are sampled identically,
    and ties in time are broken by source.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).take_from(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 words and return one row per chunk.

    Duplicate rows, including those created by mixing, never share a sequence. Only texts longer
    than a sequence are split. Rows with no words produce no chunks, and a null source never causes
    a conflict. Best-fit ties go to the oldest sequence.
    """
    return pack_best_fit(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the last stage's output.

    Each stage is written as Parquet to a new directory named after it and read back as the next
    stage's input. Losing an executor therefore recomputes only part of one stage, and the texts
    passed to packing remain available in ``mixing``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
