"""Tests for the corpus jobs on sample and empty tables, and for their CLI."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from paireval.llm import jobs
from paireval.llm.__main__ import main
from paireval.operators.basics import run_concurrently
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import run_reference_sql


def test_find_near_duplicates_matches_reference_sql(spark, sample_dir):
    actual = collect_rows(jobs.find_near_duplicates(spark, sample_dir))
    assert_same_rows(actual, run_reference_sql("find_near_duplicates", sample_dir))
    assert not all(row["kept"] for row in actual)


def test_archive_pages_cli_matches_reference_sql(spark, sample_dir, out):
    main(["archive_pages", sample_dir, str(out)])
    assert_same_rows(
        spark.read.parquet(f"{out}/result"),
        run_reference_sql("archive_pages", sample_dir),
    )
    assert list(out.glob("files/records/*.warc.gz"))


@pytest.mark.parametrize(
    ("job", "is_right"),
    [
        (jobs.score_quality, "int(kept) = quality"),
        (jobs.score_toxicity, "predicted = toxic"),
    ],
)
def test_held_out_accuracy(spark, sample_dir, job, is_right):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = job(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    n_held_out, accuracy = held_out_df.selectExpr(
        "count(*)", f"avg(int({is_right}))"
    ).first()
    assert n_held_out > 50 and accuracy > 0.95


def test_jobs_return_no_rows_for_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def run_job(name):
        return collect_rows(getattr(jobs, name)(spark, tmp_path))

    results = run_concurrently(
        spark, *(partial(run_job, name) for name in jobs.__all__)
    )
    assert results == [[]] * len(jobs.__all__)
