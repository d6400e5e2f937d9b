"""Small test tables covering edge cases. All data is synthetic, including the invalid rows."""

import csv
import io
import itertools
import json
import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from paireval.sources.aliases import HEADER_ALIASES, LABEL_ALIASES
from paireval.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, 22, 30, tzinfo=UTC)
WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]

ODIA_WORDS = [
    f"{chr(0x0B15 + a)}\u0b3e{chr(0x0B15 + b)}" for a in range(6) for b in range(5)
]
# The first two change under NFC: one decomposes and the other composes.
EDGE_CASE_WORDS = [
    "\u0b5c\u0b15",
    "\u0b15\u0b47\u0b3e",
    "\U0001d4b3y",
    "\u0915\u0916",
    "42",
    "\u241f",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \u3000\t",
    "\u200b",
    "NA",
    "null",
    "12 ?",
    ' "quoted", and\\ ',
    '""',
    '"',
    'ends in \\"',
    "\\",
    "two\nlines",
    "crlf\r\ninside\rand cr\r",
    "# no comment",
    "\ufeffmark",
    "\U0001f642 \U0001d4b3\u0b15",
    "'; ${x} {0} %s",
]
# The "sound" corpus passes every check. These names test partition paths and type inference.
DIRTY_CORPUS_NAMES = ["007", "a/b=c %41 'd'", ""]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}

Rows = list[dict[str, Any]]


def append_rows(folder: Path | str, table: str, rows: Iterable[dict[str, Any]]) -> None:
    """Append a part file to a table, creating the table if needed. Omitted columns are null."""
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in fields})
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / file_name)


def write_tables(folder: Path | str, **tables: Rows | None) -> str:
    """Write the input tables to a data directory and return its path.

    Omitted tables are written empty, except for static tables, which get small defaults.
    A table passed as None is not written.
    """
    static_tables = _make_static_tables(random.Random(0))
    for table in SCHEMAS:
        if (rows := tables.get(table, static_tables.get(table, []))) is not None:
            append_rows(folder, table, rows)
    return str(folder)


def read_rows(folder: Path | str, table: str) -> Rows:
    """Read all rows of a table."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def make_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate the non-static tables with nulls, duplicates, ties and full-range ids."""
    rng = random.Random(seed)
    ids = _sample_ids(rng, 2_000)
    benchmark, manifest = _make_benchmark_tables(rng, ids)
    native = _make_native_pairs(rng, ids, benchmark)
    log = _make_trainer_log(rng)
    tables = {
        "benchmark_pairs": benchmark,
        "batch_manifest": manifest,
        "native_pairs": native,
        "uploaded_files": _make_uploads(rng),
        "training_runs": _make_training_runs(rng),
        "trainer_log": log,
        "checkpoint_files": _make_checkpoint_files(rng, log),
        "model_logits": _make_model_logits(rng, benchmark, native),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def encode_file(file_format: str, header: list[str], records: list[list[Any]]) -> bytes:
    """Serialise a header and records to bytes in the given file format."""
    if file_format in ("csv", "tsv"):
        text = io.StringIO()
        separator = "," if file_format == "csv" else "\t"
        csv.writer(text, delimiter=separator).writerows([header, *records])
        return text.getvalue().encode()
    if file_format == "parquet":
        content = io.BytesIO()
        columns = [
            pa.array([record[i] for record in records]) for i in range(len(header))
        ]
        pq.write_table(pa.table(columns, names=header), content)
        return content.getvalue()
    objects = [dict(zip(header, record)) for record in records]
    if file_format == "json":
        return json.dumps(objects, indent=1).encode()
    return "".join(
        json.dumps(obj, ensure_ascii=False) + "\n" for obj in objects
    ).encode()


def _sample_ids(rng: random.Random, count: int) -> list[int]:
    centres = [-(2**63) + 500, -(2**40), 0, 2**16, 2**40, 2**63 - 500]
    ids = [centre + offset for centre in centres for offset in range(-400, 400)]
    return rng.sample(ids, count)


def _make_sentence(
    rng: random.Random, n_words: int, words: list[str] = ODIA_WORDS
) -> str:
    return " ".join(rng.choices(words, k=n_words))


def _make_dirty_text(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TEXTS)
    n_words = rng.choice([1, 1, 2, 5, 9, 16, 32, 63, 64, 65, 127, 140])
    words = rng.choice(
        [ODIA_WORDS[:2], ODIA_WORDS, ODIA_WORDS + EDGE_CASE_WORDS, EDGE_CASE_WORDS]
    )
    return _make_sentence(rng, n_words, words).replace(
        " ", rng.choice([" ", "  ", *WHITESPACE_CHARS]), 2
    )


def _make_dirty_text_pair(
    rng: random.Random, existing_rows: Rows
) -> dict[str, str | None]:
    texts = {"premise": _make_dirty_text(rng), "hypothesis": _make_dirty_text(rng)}
    if existing_rows and rng.random() < 0.4:
        source = rng.choice(existing_rows)
        for column in rng.choice([["premise"], ["premise", "hypothesis"]]):
            texts[column] = (
                source[column]
                and source[column].replace("\u0b5c", "\u0b21\u0b3c") + " "
            )
    return texts


def _make_clean_text_pair(rng: random.Random) -> dict[str, str]:
    return {"premise": _make_sentence(rng, 9), "hypothesis": _make_sentence(rng, 5)}


def _make_benchmark_tables(rng: random.Random, ids: list[int]) -> tuple[Rows, Rows]:
    rows = []
    manifest = []
    batch_ids = itertools.count()
    for corpus in ["sound", *DIRTY_CORPUS_NAMES, "announced only"]:
        corpus_rows: Rows = []
        for split in ["train", "train", "validation", "test"]:
            batch = {"batch_id": next(batch_ids), "corpus": corpus, "split": split}
            is_missing = corpus == "announced only" or (corpus, split) == (
                "",
                "validation",
            )
            for _ in range(0 if is_missing else 32):
                if corpus == "sound":
                    values = {**_make_clean_text_pair(rng), "label": rng.randrange(3)}
                else:
                    labels = (
                        [0, 1]
                        if corpus == "007"
                        else [0, 0, 1, 1, 2, 2, None, -1, 2**40]
                    )
                    values = {
                        **_make_dirty_text_pair(rng, corpus_rows),
                        "label": rng.choice(labels),
                    }
                corpus_rows.append({"pair_id": ids.pop(), **batch, **values})
            if corpus in ("sound", "007"):
                manifest.append({**batch, "expected_rows": 32})
            elif split != "test":
                manifest.append({**batch, "expected_rows": rng.choice([31, 32, 33])})
        rows += corpus_rows
    # Two distinct pairs whose keys would collide if the texts were concatenated with a separator.
    for split, texts in [("train", ("a\u241fb", "c")), ("test", ("a", "b\u241fc"))]:
        values = {"premise": texts[0], "hypothesis": texts[1], "label": 0}
        rows.append(
            {
                "pair_id": ids.pop(),
                "batch_id": -1,
                "corpus": "keys",
                "split": split,
                **values,
            }
        )
    return rows, manifest


def _make_native_pairs(rng: random.Random, ids: list[int], benchmark: Rows) -> Rows:
    raw_labels = [
        " Entail\xa0",
        "N",
        "neutral",
        "2.0",
        "+1",
        "-0.00",
        "1.5",
        "1\n",
        "3",
        "\u0b67",
    ]
    rows = []
    for corpus in ["sound", *DIRTY_CORPUS_NAMES[:2], "native only"]:
        corpus_rows = [row for row in benchmark if row["corpus"] == corpus]
        for i in range(40):
            if corpus == "sound":
                values = {
                    **_make_clean_text_pair(rng),
                    "label": rng.choice(["entailment", "contradiction"]),
                }
            else:
                label = (
                    rng.choice([*raw_labels, None, "", "NA"])
                    if corpus_rows
                    else "maybe"
                )
                values = {**_make_dirty_text_pair(rng, corpus_rows), "label": label}
            timestamp = START_TIME + timedelta(
                minutes=rng.randrange(300), microseconds=rng.randrange(999)
            )
            metadata = {
                "genre": rng.choice([None, "", "\u2003", "News", " news\xa0", "forum"]),
                "annotator": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
                "annotated_at": rng.choice(
                    [None, timestamp, timestamp.replace(year=1969)]
                ),
            }
            rows.append({"pair_id": ids.pop(), "corpus": corpus, **values, **metadata})
    return rows


def _make_uploads(rng: random.Random) -> Rows:
    headers = [
        ["premise", "hypothesis", "label"],
        ["sentence1", "sentence2", "gold_label"],
        [" Context", "TEXT_B\xa0", "class"],
        ["premise", "sent1", "label"],
    ]
    rows = []
    for file_id in _sample_ids(rng, 60):
        file_format = rng.choice(["csv", "tsv", "json", "jsonl", "parquet"])
        labels = rng.choice(
            [["0", "1.0", "2"], ["neutral", "entailment"], [" C", "e"], ["1", None]]
        )
        records = [
            [*_make_dirty_text_pair(rng, []).values(), rng.choice(labels)]
            for _ in range(rng.randrange(4))
        ]
        content = encode_file(file_format, rng.choice(headers), records)
        rows.append(
            {
                "file_id": file_id,
                "path": f"in.box/{rng.randrange(3)}.{rng.choice([file_format] * 9 + ['txt'])}",
                "uploaded_at": START_TIME
                + timedelta(minutes=rng.choice([0, 0, 20, 40, 5000])),
                "content": rng.choice([content] * 9 + [None, b"", b"\xff\xfe"]),
            }
        )
    return rows


def _make_training_runs(rng: random.Random) -> Rows:
    return [
        {
            "run_id": run_id,
            "corpus": ["sound", "007", None, "sound"][run_id % 4],
            "random_state": rng.choice([None, 1, 2]),
            "learning_rate": rng.choice([None, 3e-5, 3e-5, 3e-5]),
            "weight_decay": 0.01,
            "batch_size": rng.choice([None, 32, 32, 32]),
            "max_epochs": [None, 0, 4, 6, 6][run_id % 5],
            "patience": rng.choice([None, -1, 0, 1, 2, 3, 5]),
            "fp16": rng.choice([None, True, False]),
            "started_at": START_TIME,
        }
        for run_id in range(3, 45)
    ]


def _make_trainer_log(rng: random.Random) -> Rows:
    rows: Rows = []
    for run_id in range(1, 40):
        stride = rng.choice([1, 700, 30_000])
        for attempt in sorted(rng.sample([1, 2, 3, 70_000], rng.choice([1, 1, 2, 4]))):
            first_step = rng.randrange(6)
            for step in sorted(
                rng.choices(
                    range(first_step, first_step + 12), k=rng.choice([1, 6, 16])
                )
            ):
                entry = {
                    "entry_id": len(rows) * 20_000,
                    "run_id": run_id,
                    "attempt": attempt,
                    "step": step * stride,
                    "epoch": rng.choice([step / 2, step / 2, None, math.nan]),
                    "loss": rng.choice([None, 0.5, 0.7] * 9 + [math.nan]),
                    "eval_accuracy": rng.choice(
                        [
                            None,
                            math.nan,
                            math.inf,
                            0.0,
                            0.35,
                            0.4,
                            0.6,
                            0.72125,
                            rng.random(),
                        ]
                    ),
                    "eval_macro_f1": rng.choice([None, math.nan, 0.5]),
                    "eval_loss": rng.choice([None, math.inf, 0.9] * 9 + [math.nan]),
                    "logged_at": START_TIME
                    + timedelta(microseconds=rng.randrange(10**10)),
                }
                rows += [entry] * rng.choice([1, 1, 1, 3])
    return rows


def _make_checkpoint_files(rng: random.Random, log: Rows) -> Rows:
    file_names = [
        "model.safetensors",
        "optimizer.pt",
        "trainer_state.json",
        "model.safetensors.tmp",
    ]
    return [
        {"run_id": run_id, "step": step, "file_name": name, "size_bytes": size}
        for run_id, step in sorted(
            {(entry["run_id"] + 1, entry["step"]) for entry in log[::9]}
        )
        + [(entry["run_id"], entry["step"]) for entry in log[::2]]
        for name in rng.sample(file_names, rng.choice([1, 3, 4]))
        for size in [rng.choice([None, 0, 5, 5, 5])]
    ]


def _make_model_logits(rng: random.Random, benchmark: Rows, native: Rows) -> Rows:
    invalid_logits = [
        None,
        [],
        [1, 2],
        [1, 2, 3, 4],
        [0, None, 1],
        [math.nan, 0, 1],
        [0, -math.inf, 1],
    ]
    edge_case_logits = [
        [0, 0, 0],
        [-0.0, 0.0, -1],
        [1, 2, 2],
        [1000, -1000, 999.5],
        [-1000, -999, -1000],
    ]
    examples = [row for row in benchmark if row["split"] != "train"]
    examples += [{**row, "split": "native_test"} for row in native]
    rows: Rows = []
    for run_id, step in [
        (2, 1),
        (3, 2),
        (3, 1400),
        (4, 3),
        (5, 60_000),
        (5, 4),
        (6, 5),
        (7, 2),
    ]:
        corpus = "007" if run_id == 5 else "sound"
        skipped_split = {(3, 2): "native_test", (4, 3): "test"}.get((run_id, step))
        corpus_rows = [
            row
            for row in examples
            if row["corpus"] == corpus and row["split"] != skipped_split
        ]
        mismatched_rows = [
            {**row, "split": "validation"} for row in rng.sample(benchmark + native, 6)
        ]
        for split, pair_id in {
            (row["split"], row["pair_id"]): 0 for row in corpus_rows + mismatched_rows
        }:
            n_attempts = 1 if run_id == 7 else rng.choice([0, 1, 1, 3])
            for attempt in rng.sample(range(1, 5), n_attempts):
                typical = [rng.gauss(0, 2) for _ in range(3)]
                logits = rng.choice(
                    [
                        rng.choice(invalid_logits),
                        rng.choice(edge_case_logits),
                        typical,
                        typical,
                        typical,
                    ]
                )
                row = {
                    "run_id": run_id,
                    "step": step,
                    "split": split,
                    "pair_id": pair_id,
                    "attempt": attempt,
                    "logits": [3, 1, 1] if run_id == 7 else logits,
                    "scored_at": START_TIME
                    + timedelta(minutes=rng.choice([0, 29, 30, 95, 20_000])),
                }
                rows += [row] * rng.choice([1, 1, 2])
    return rows


def _make_static_tables(rng: random.Random) -> dict[str, Rows]:
    def make_weights() -> list[float]:
        return [rng.randrange(-40, 40) / 64 for _ in range(3)]

    model_words = [
        *ODIA_WORDS[:-3],
        "\u0b21\u0b3c\u0b15",
        "\u0b15\u0b4b",
        "NA",
        "\U0001d4b3y",
    ]
    pieces = [
        "[PAD]",
        "[UNK]",
        "[CLS]",
        "[SEP]",
        "\U0001d4b3",
        "##y",
        "a",
        "##a",
        "##aa",
        "4",
    ]
    pieces += ODIA_WORDS[:8] + [word[:2] for word in ODIA_WORDS[::5]]
    pieces += [f"##{word[2]}" for word in ODIA_WORDS[:4]]
    return {
        "frozen_model": [
            {
                "word": word,
                "shared_weights": make_weights(),
                "novel_weights": make_weights(),
            }
            for word in model_words
        ],
        "subword_vocab": [
            {"token_id": 2**33 - i, "piece": piece} for i, piece in enumerate(pieces)
        ],
        "label_aliases": [
            {"spelling": s, "label": label} for s, label in LABEL_ALIASES.items()
        ],
        "header_aliases": [
            {"spelling": s, "canonical": c} for s, c in HEADER_ALIASES.items()
        ],
    }
