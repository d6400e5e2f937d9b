"""Test word weights that are joined instead of broadcast, and the Spark ML pipeline."""

import json
import math
import random

import pytest

from paireval.models import frozen
from paireval.models.frozen import JoinedWeightsModel, WordWeightsModel
from paireval.models.linear import WordClassifier
from paireval.models.pipeline import fit_pipeline
from paireval.models.trained import load_model
from paireval.operators import joins
from paireval.operators.basics import local_frame
from paireval.plans import scoring
from paireval.sources.tables import SCHEMAS, Tables
from tests.comparing import assert_same_rows, run_reference_sql
from tests.odd_tables import read_rows

PAIRS_SCHEMA = "premise STRING, hypothesis STRING, gold INT"


def test_joined_logits_match_broadcast_exactly_with_skewed_keys(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "_SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(joins, "HOT_ROWS", 2)
    rng = random.Random(0)
    rows = read_rows(odd_dir, "frozen_model")
    for row in rows:
        for column in ("shared_weights", "novel_weights"):
            row[column] = [rng.gauss(0, 1) * 10 ** rng.randint(-8, 8) for _ in range(3)]
    weights_df = local_frame(spark, rows, SCHEMAS["frozen_model"])
    pairs_df = Tables(spark, odd_dir).pairs()
    for max_length in (128, 5):
        broadcast, joined = (
            sorted(
                model_cls(weights_df, max_length)
                .with_logits(pairs_df.union(pairs_df))
                .collect(),
                key=repr,
            )
            for model_cls in (WordWeightsModel, JoinedWeightsModel)
        )
        assert joined == broadcast and any(any(row.logits) for row in joined)


def test_model_over_broadcast_limit_falls_back_to_join(
    spark, odd_dir, monkeypatch, configure
):
    monkeypatch.setattr(frozen, "_MAX_WORDS", 3)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Tables(spark, odd_dir)
    job = scoring.evaluate_all_splits
    model = load_model(tables)
    plan = (
        model.with_logits(tables.pairs())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Join" in plan and "Broadcast" not in plan and "Python" not in plan
    assert_same_rows(job(spark, odd_dir), run_reference_sql(job, odd_dir))
    with pytest.raises(ValueError, match="stream"):
        model.with_logits(tables.stream("native_pairs"))


def test_pipeline_fits_on_precomputed_terms_without_text_columns(spark):
    rows = [
        ("a", "a x", 0),
        ("a b", "a x b", 0),
        ("a", "a\u3000y b", 1),
        (None, None, 2),
    ]
    train_df = spark.createDataFrame(rows, PAIRS_SCHEMA).coalesce(1)
    classifier = WordClassifier()
    terms_df = classifier.with_terms(train_df).select("gold", "terms")
    model = fit_pipeline(terms_df, penalty=0.01, n_features=64)
    from_text_df = model.pipeline.transform(train_df.fillna(""))
    precomputed_df = classifier.with_measures_apart(terms_df)
    assert (
        from_text_df.select(precomputed_df.columns).collect()
        == precomputed_df.collect()
    )
    assert [row.prediction for row in from_text_df.collect()] == [0, 0, 1, 2]
