"""Publish a set of result files atomically.

Every run writes only to a new folder under ``releases``. It commits by creating an empty marker
file of the same name under ``published``, which is atomic on any file system, and readers see only
releases that have a marker. Nothing is renamed or overwritten, so a run can safely fail at any
point, writers need no lock, and in-progress reads are unaffected. Superseded releases are retained
until you remove them.

A release either holds the complete result, or has a ``manifest`` listing the corpora it covers.
Each corpus is then served by the latest release that did not fail for it.
"""

import re
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from paireval import storage
from paireval.functions.literals import literal
from paireval.operators.basics import aggregate, empty_frame, project
from paireval.operators.joins import broadcast_if_small
from paireval.sources import sinks

_MANIFEST_SCHEMA = "corpus STRING, failure STRING, release STRING, release_no INT"
_RELEASE_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]+")


class Release:
    """A context manager that provides a new ``folder`` and publishes it on successful exit.

    An exception is recorded in the folder's ``failure.json`` and then propagated.
    """

    def __init__(self, spark: SparkSession, place: str) -> None:
        self._spark, self._place = spark, str(place)
        matches = map(
            _RELEASE_NAME_PATTERN.fullmatch,
            storage.list_child_names(spark, f"{place}/releases"),
        )
        self.number = 1 + max((int(match[1]) for match in matches if match), default=0)
        self.folder = storage.ScratchDir(
            spark, f"{place}/releases", f"{self.number:08d}"
        ).path
        self._name = self.folder.rpartition("/")[2]

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, kind: type | None, error: BaseException | None, traceback: object
    ) -> None:
        if error is not None:
            return self._record(error)
        try:
            storage.write_bytes(
                self._spark, f"{self._place}/published/{self._name}", b""
            )
        except Exception as publish_error:
            self._record(publish_error)
            raise

    def write_manifest(self, outcomes: DataFrame) -> None:
        """Write a manifest of each ``corpus`` and the ``failure`` that blocks it, if any."""
        release_columns = {
            "release": literal(self._name),
            "release_no": literal(self.number),
        }
        manifest = project(outcomes, ["corpus", "failure"], **release_columns)
        sinks.write(manifest, f"{self.folder}/manifest", "json")

    def _record(self, error: BaseException) -> None:
        details = {
            "release_no": self.number,
            "failure": type(error).__name__,
            "message": str(error),
        }
        storage.write_json_file(self._spark, f"{self.folder}/failure.json", details)


class Published:
    """A snapshot of the releases published at a location. Later releases do not affect it."""

    def __init__(self, spark: SparkSession, place: str) -> None:
        self._spark = spark
        self._releases = f"{place}/releases"
        self._names = [
            *filter(
                _RELEASE_NAME_PATTERN.fullmatch,
                storage.list_child_names(spark, f"{place}/published"),
            )
        ]

    @property
    def latest_folder(self) -> str | None:
        """The folder of the latest release, or None if nothing is published."""
        return f"{self._releases}/{self._names[-1]}" if self._names else None

    def history(self) -> DataFrame:
        """Read all manifests: corpus, failure, ``release`` (the folder name) and release_no."""
        if not self._names:
            return empty_frame(self._spark, _MANIFEST_SCHEMA)
        paths = [f"{self._releases}/{name}/manifest" for name in self._names]
        return self._spark.read.json(paths, _MANIFEST_SCHEMA, mode="FAILFAST")

    @cached_property
    def corpora(self) -> DataFrame:
        """Each corpus with its latest successful release and release_no, null if there is none.

        ``failure`` is the reason the most recent release failed for that corpus, if it did.
        """
        success_aggs = {
            c: f"max({c}) FILTER (WHERE failure IS NULL)"
            for c in ("release", "release_no")
        }
        latest_df = aggregate(
            self.history(),
            ["corpus"],
            **success_aggs,
            failure="max_by(failure, release)",
        )
        return broadcast_if_small(latest_df)

    def read(self, subfolder: str, schema: str, file_format: str) -> DataFrame:
        """Read a subfolder, taking each corpus's rows from its latest successful release."""
        dfs = [empty_frame(self._spark, schema)]
        for release_name in self._serving:
            path = f"{self._releases}/{release_name}/{subfolder}"
            release_df = sinks.read(
                self._spark, path, schema, file_format, by=["corpus"]
            )
            served_corpora = self.corpora.where(f"release = {literal(release_name)}")
            dfs.append(release_df.join(served_corpora, "corpus", "semi"))
        return reduce(DataFrame.unionByName, dfs)

    @cached_property
    def _serving(self) -> list[str]:
        return self.corpora.selectExpr("sort_array(collect_set(release))").first()[0]
