"""Jobs that ingest user-uploaded files."""

from paireval.plans.uploads.loading import (
    load_native_files,
    load_split_files,
    upload_verdicts,
    upsert_native_files,
)
from paireval.plans.uploads.reading import (
    file_fingerprints,
    read_delimited_files,
    read_json_files,
)

__all__ = [
    "file_fingerprints",
    "load_native_files",
    "load_split_files",
    "read_delimited_files",
    "read_json_files",
    "upload_verdicts",
    "upsert_native_files",
]
