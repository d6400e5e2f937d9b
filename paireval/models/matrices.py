"""Serialization and file storage for weight and training-state matrices.

These matrices grow with the vocabulary size and the number of models. A matrix computed by a task
is therefore kept in a file that other tasks read and copy, and the driver holds only a reference.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import SparkSession

from paireval import storage
from paireval.operators.basics import Record, map_records

MATRIX_REF_SCHEMA = "uri STRING, sha256 STRING, n_rows BIGINT, n_columns BIGINT"


@dataclass(frozen=True)
class StoredMatrix:
    """A reference to the first ``n_columns`` of a matrix file. Load it with ``np.asarray``."""

    uri: str
    sha256: str
    n_rows: int
    n_columns: int

    @property
    def shape(self) -> tuple[int, int]:
        """The row and column counts."""
        return self.n_rows, self.n_columns

    @property
    def size(self) -> int:
        """The number of elements."""
        return self.n_rows * self.n_columns

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        fs, path = storage.get_arrow_filesystem(self.uri)
        with fs.open_input_file(path) as stream:
            content = stream.read()
        if hashlib.sha256(content).hexdigest() != self.sha256:
            raise ValueError(
                f"{self.uri} is damaged, or a later run has written over it"
            )
        return np.ascontiguousarray(
            deserialize_matrix(content)[:, : self.n_columns], dtype
        )


Matrix = np.ndarray | StoredMatrix


def serialize_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a matrix to bytes, omitting all-zero rows."""
    nonzero_rows = np.flatnonzero(matrix.any(axis=1)).astype(np.int32)
    buffer = io.BytesIO()
    np.savez(buffer, shape=matrix.shape, rows=nonzero_rows, values=matrix[nonzero_rows])
    return buffer.getvalue()


def deserialize_matrix(content: bytes) -> np.ndarray:
    """Deserialize the output of ``serialize_matrix`` into a new array."""
    with np.load(io.BytesIO(content)) as npz:
        values = npz["values"]
        matrix = np.zeros(npz["shape"], values.dtype)
        matrix[npz["rows"]] = values
    return matrix


def to_broadcast_value(matrix: Matrix) -> bytes | Record:
    """Return a ``MATRIX_REF_SCHEMA`` record for a stored matrix, or serialized bytes otherwise."""
    return (
        asdict(matrix) if isinstance(matrix, StoredMatrix) else serialize_matrix(matrix)
    )


def fetch_matrix_bytes(broadcast_value: bytes | Record) -> bytes:
    """Resolve the output of ``to_broadcast_value`` to a serialized matrix."""
    return (
        broadcast_value
        if isinstance(broadcast_value, bytes)
        else serialize_matrix(np.asarray(StoredMatrix(**broadcast_value)))
    )


def try_store_matrix(matrix: np.ndarray, uri: str) -> Record | None:
    """Write a matrix from within a task.

    Returns a ``MATRIX_REF_SCHEMA`` record, or None if pyarrow cannot write to the URI.
    """
    content = serialize_matrix(matrix)
    try:
        fs, path = storage.get_arrow_filesystem(uri)
        parent_dir = path.rpartition("/")[0]
        if fs.get_file_info(parent_dir).type != FileType.Directory:
            return None
        # Write to a temp file and rename, so concurrent task attempts never leave a partial file.
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(content)
        fs.move(temp_path, path)
    except (OSError, pa.ArrowException):
        return None
    return asdict(StoredMatrix(uri, hashlib.sha256(content).hexdigest(), *matrix.shape))


def save_matrix(spark: SparkSession, matrix: Matrix, path: str) -> tuple[Matrix, str]:
    """Write a matrix and return the saved matrix with the SHA-256 checksum of its file.

    A ``StoredMatrix`` is copied by a task, falling back to the driver only if the task cannot
    write to the path.
    """
    if isinstance(matrix, StoredMatrix):
        parent_dir, _, filename = path.rpartition("/")
        uri = f"{storage.resolve_mount_uri(spark, parent_dir)}/{filename}"
        if uri == matrix.uri:
            return matrix, matrix.sha256
        storage.write_placeholder(spark, path)
        copy_df = map_records(
            spark.range(0, 1, 1, 1),
            partial(_copy_matrix, matrix, uri),
            MATRIX_REF_SCHEMA,
        )
        if refs := copy_df.collect():
            return StoredMatrix(*refs[0]), refs[0].sha256
        matrix = np.asarray(matrix)
    content = serialize_matrix(matrix)
    storage.write_bytes(spark, path, content)
    return matrix, hashlib.sha256(content).hexdigest()


def _copy_matrix(
    matrix: StoredMatrix, uri: str, once: Iterator[Record]
) -> Iterator[Record]:
    return filter(None, (try_store_matrix(np.asarray(matrix), uri) for _ in once))
