"""The class labels of a task, loaded from an optional dimension table in the data folder."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from paireval.domain import CLASS_NAMES
from paireval.operators.basics import collect_bounded, local_frame
from paireval.settings import DEFAULT_LABEL_MAP

MAX_CLASSES = 500_000


@dataclass(frozen=True)
class LabelSet:
    """Ordered class names. A class's id is its index in ``names`` and in the logits."""

    names: tuple[str, ...] = CLASS_NAMES

    @classmethod
    def of(cls, labels_df: DataFrame) -> Self:
        """Build from label_id and label_name rows, defaulting to the three NLI classes if empty."""
        table = collect_bounded(labels_df, MAX_CLASSES, "label_names").sort_by(
            "label_id"
        )
        ids = table["label_id"].to_pylist()
        names = table["label_name"].to_pylist()
        if ids != list(range(len(ids))) or len(set(names) - {None}) < len(names):
            raise ValueError("label_names must number distinct names from 0, each once")
        return cls(tuple(names) or CLASS_NAMES)

    def __len__(self) -> int:
        return len(self.names)

    def spellings(self) -> dict[str, int]:
        """Map each lowercase name and each id string, such as ``1`` or ``1.0``, to its class id.

        A name takes precedence over an identical id string. Names that differ only in case or
        surrounding whitespace are ambiguous, so they are omitted.
        """
        numeric_ids = {
            f"{k}{suffix}": k for k in range(len(self)) for suffix in ("", ".0")
        }
        ids_by_name: dict[str, int | None] = {}
        for label_id, name in enumerate(name.strip().lower() for name in self.names):
            ids_by_name[name] = None if name in ids_by_name else label_id
        return {
            text: label_id
            for text, label_id in (numeric_ids | ids_by_name).items()
            if label_id is not None
        }

    def label_map(self, label_map_json: str | None) -> str | None:
        """Return the given JSON label map, replacing the default with one for these classes."""
        if label_map_json != DEFAULT_LABEL_MAP:
            return label_map_json
        return json.dumps({name: label_id for label_id, name in enumerate(self.names)})

    def named(self, df: DataFrame, /, **columns: str) -> DataFrame:
        """Add class name columns, each specified as ``name_column="id_column"``."""
        for name_column, id_column in columns.items():
            entries = [
                {id_column: label_id, name_column: name}
                for label_id, name in enumerate(self.names)
            ]
            labels_df = local_frame(
                df.sparkSession, entries, f"{id_column} INT, {name_column} STRING"
            )
            df = df.join(labels_df.hint("broadcast"), id_column, "left").select(
                *df.columns, name_column
            )
        return df
