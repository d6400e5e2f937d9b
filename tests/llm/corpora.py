"""Small test corpora and reference implementations of logic shared by the operators.

All texts, insults and addresses here are synthetic.
"""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import paireval.llm
from paireval.operators.basics import local_frame

Rows = list[dict[str, Any]]

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

TOXIC_WORDS = ("zworpface", "grubnix", "flobwit", "mudzoggle")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """block shard key value digest node chunk label score kept size rank copy copies entry
    given queue pool payload content original page sketch learn text_hash metadata cells spans
    slot groups planes ids pieces tier offset start length vector trees code error _salt _range a.b
    """.split()

_SYLLABLES = "an be ca do er fi ha in lo me né on pa ri se tü".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random synthetic words mixed with common stop words."""

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else rare_word

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict[str, Any]:
    """Build a row of the documents table."""
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_documents(first_id: int = 10_000) -> Rows:
    """Build rows covering nulls, empty and very long texts, unusual characters and duplicates."""
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "One\tTWO  three\n",
        "one two three",
        "ÉCOLE école ǅ 😀 a\u00a0b c\x1cd \x00 e\u2028f",
        "x" * 70_000,
        generate_text(rng, 30_000),
    ]
    rows = [document(first_id + i, text) for i, text in enumerate(texts)]
    duplicate = document(first_id + 20, generate_text(rng, 30))
    null_id_row = document(None, generate_text(rng, 30))
    null_metadata_row = {
        **dict.fromkeys(duplicate),
        "doc_id": -(2**62),
        "text": generate_text(rng, 30),
    }
    return [
        *rows,
        duplicate,
        dict(duplicate),
        null_id_row,
        null_metadata_row,
        dict.fromkeys(duplicate),
    ]


def make_labelled_corpus(n_documents: int) -> tuple[Rows, Rows]:
    """Return documents, some low-quality or toxic, and the ground-truth labels for all of them."""
    rng, documents, labels = random.Random(2), [], []
    for doc_id in range(n_documents):
        words = generate_text(rng, rng.randint(40, 120)).split()
        is_low_quality = doc_id % 5 == 1
        is_toxic = doc_id % 7 == 2
        if is_low_quality and doc_id % 2:
            words = [f"{word.upper()}!!" for word in words]
        elif is_low_quality:
            words = [word for word in words[:8] for _ in range(10)]
        if is_toxic:
            for toxic_word in rng.sample(TOXIC_WORDS, 2):
                words.insert(rng.randrange(len(words)), toxic_word)
        source = (
            "farm"
            if is_low_quality and rng.random() < 0.8
            else rng.choice(["web", "web", "books"])
        )
        documents.append(document(doc_id, " ".join(words), source))
        labels.append(
            {
                "doc_id": doc_id,
                "quality": int(not is_low_quality),
                "toxic": int(is_toxic),
            }
        )
    return documents, labels


def create_df_with_conflicting_columns(
    spark: SparkSession, rows: Sequence[dict], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' own columns."""
    return local_frame(spark, rows, schema).select(
        "*", *(F.lit(c).alias(c) for c in CONFLICTING_COLUMNS)
    )


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def compute_expected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> Rows:
    """Compute n_links, component_id and kept for each row, given edges as pairs of row indices."""
    neighbours = [set() for _ in ids]
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    rows = []
    for node, node_id in enumerate(ids):
        visited, frontier = {node}, {node}
        while (
            frontier := set().union(*(neighbours[member] for member in frontier))
            - visited
        ):
            visited |= frontier
        min_id = min(ids[member] for member in visited)
        n_links = len(neighbours[node])
        rows.append(
            {"n_links": n_links, "component_id": min_id, "kept": min_id == node_id}
        )
    return rows


def run_reference_sql(job_name: str, data_dir: str) -> Rows:
    """Run the job's reference SQL file in DuckDB against the tables in ``data_dir``."""
    sql = (
        Path(paireval.llm.__file__)
        .with_name(f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql)).to_pylist()
