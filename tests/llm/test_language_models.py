"""Tests for context-tree weighting and the unigram baseline against their textbook definitions."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from paireval.llm import jobs
from paireval.llm.context_tree import compute_code_lengths
from paireval.llm.tally import score_jointly
from paireval.llm.unigram import UNIGRAM_MODEL
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    document,
    create_df_with_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    split_words,
)


class ReferenceContextTreeWeighting:
    """The original sequential context-tree weighting algorithm, with per-bit block probability updates."""

    def __init__(self, depth):
        self.depth = depth
        # Per node: (zero count, one count, log KT estimate, log probability of its children).
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0))

    def bits(self, text, learn=False):
        data = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        total = 0.0
        for pos in range(self.depth, len(data)):
            bit_string = f"{data[pos]:08b}"
            for bit_index in range(8):
                path = [
                    (bit_string[:bit_index], data[pos - d : pos])
                    for d in range(self.depth, -1, -1)
                ]
                total -= self._log_gain(
                    path, int(bit_string[bit_index]), learn
                ) / math.log(2)
        return total

    def _log_gain(self, path, bit, learn):
        """Return the change in the root's weighted log probability after observing ``bit``."""
        gain = 0.0
        for node in path:
            zeros, ones, log_kt, log_children = self.nodes[node]
            new_log_kt = log_kt + math.log(
                ((zeros, ones)[bit] + 0.5) / (zeros + ones + 1)
            )
            new_log_children = log_children + gain
            if learn:
                self.nodes[node] = (
                    zeros + 1 - bit,
                    ones + bit,
                    new_log_kt,
                    new_log_children,
                )
            is_leaf = node is path[0]
            gain = (
                new_log_kt - log_kt
                if is_leaf
                else log_add_exp(new_log_kt, new_log_children)
                - log_add_exp(log_kt, log_children)
            )
        return gain


def log_add_exp(a, b):
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


@pytest.mark.parametrize("depth", [2, 5])
def test_code_lengths_match_sequential_reference(spark, monkeypatch, depth):
    monkeypatch.setattr("paireval.llm.context_tree._GRAMS_PER_TASK", 300)
    rng = random.Random(10)
    short_edge_cases = [
        row for row in make_edge_case_documents() if len(row["text"] or "") < 1_000
    ]
    rows = [
        *(document(doc_id, generate_text(rng, 25)) for doc_id in range(16)),
        *short_edge_cases,
    ]
    reference_model = ReferenceContextTreeWeighting(depth)
    for row in rows:
        if row["doc_id"] is not None and row["doc_id"] % 4:
            reference_model.bits(row["text"], learn=True)
    code_lengths_df = compute_code_lengths(
        create_df_with_conflicting_columns(spark, rows),
        learn_from="doc_id % 4 <> 0",
        depth=depth,
        block_bytes=3_000,
    )
    expected = [
        {"doc_id": row["doc_id"], "bits": reference_model.bits(row["text"])}
        for row in rows
    ]
    assert_same_rows(code_lengths_df.select("doc_id", "bits"), expected)


def test_untrained_model_uses_eight_bits_per_byte(spark):
    code_lengths_df = compute_code_lengths(
        create_df_with_conflicting_columns(
            spark, [document(1, "né"), document(2, None)]
        ),
        learn_from="false",
    )
    expected = [
        {"n_bytes": n, "bits_per_byte": 8.0, "score": n * -math.log10(256)}
        for n in (4, 1)
    ]
    assert_same_rows(
        code_lengths_df.select("n_bytes", "bits_per_byte", "score"), expected
    )


def test_job_computes_unigram_baseline_and_penalizes_noisy_text(spark, tmp_path):
    def is_held_out(row):
        return (
            row["doc_id"] is not None
            and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 1
        )

    rng = random.Random(11)
    rows = [
        *(document(doc_id, generate_text(rng, 60)) for doc_id in range(60)),
        *make_edge_case_documents(),
    ]
    fluent_row, noisy_row = [row for row in rows if is_held_out(row)][:2]
    noisy_row["text"] = "".join(rng.sample(fluent_row["text"], len(fluent_row["text"])))
    create_df_with_conflicting_columns(spark, rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = collect_rows(jobs.score_language_model(spark, tmp_path))

    tokens = [[*split_words(row["text"]), None] for row in rows]
    counts = Counter(
        t
        for row, doc_tokens in zip(rows, tokens)
        if not is_held_out(row)
        for t in doc_tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        {
            "doc_id": row["doc_id"],
            "held_out": is_held_out(row),
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 0.5) / smoothed_total)
                for token in doc_tokens
            ),
        }
        for row, doc_tokens in zip(rows, tokens)
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scores], expected
    )
    bits_per_byte = {row["doc_id"]: row["bits_per_byte"] for row in scores}
    assert (
        bits_per_byte[fluent_row["doc_id"]] < 2.5
        and bits_per_byte[noisy_row["doc_id"]] > 6
    )
    assert all(row["score"] < 0 for row in scores)


def test_scores_are_independent_of_block_size_and_joint_scoring(spark, configure):
    rng = random.Random(12)
    rows = [
        *(document(doc_id, generate_text(rng, 30)) for doc_id in range(50)),
        document(50, None),
    ]
    documents_df = create_df_with_conflicting_columns(
        spark, rows + [rows[0]] * 30
    ).coalesce(1)
    ctw_scores = sorted(
        compute_code_lengths(documents_df).select("doc_id", "bits").collect()
    )
    unigram_scores = sorted(score_jointly(documents_df, [UNIGRAM_MODEL]).collect())
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    joint_scores = sorted(
        compute_code_lengths(
            documents_df, beside=[UNIGRAM_MODEL], block_bytes=6_000
        ).collect()
    )
    assert [(row.doc_id, row.bits) for row in joint_scores] == ctw_scores
    assert [row[:5] for row in joint_scores] == unigram_scores


def test_empty_input_returns_no_scores(spark):
    assert (
        compute_code_lengths(
            create_df_with_conflicting_columns(spark, []), beside=[UNIGRAM_MODEL]
        ).collect()
        == []
    )


def test_rejects_depth_above_maximum(spark):
    with pytest.raises(ValueError, match="depth"):
        compute_code_lengths(create_df_with_conflicting_columns(spark, []), depth=6)
