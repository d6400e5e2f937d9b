"""Directory and small-file utilities for any file system that Spark supports."""

import atexit
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any
from urllib.parse import quote, urlsplit

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from paireval.session import is_local

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_CORRUPTION_EXCEPTIONS = ("ChecksumException", "EOFException")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, and set it as Spark's checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="paireval-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    shared_dir = shared_dir.rstrip("/")
    if not checkpoint_dir or urlsplit(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/paireval/{job}-{uuid.uuid4().hex}"


def to_path_segment(value: object) -> str:
    """Escape a value as a single path segment that is not hidden and prevents path traversal."""
    return re.sub(r"\A[._]|\A\Z", r"%\g<0>", quote(str(value), safe=""))


def mark_managed_dir(spark: SparkSession, folder: str) -> None:
    """Mark a directory as output managed by this library, which reruns may overwrite.

    The marker is a hidden sibling file. A non-empty directory without one raises FileExistsError.
    """
    parent, separator, name = folder.rpartition("/")
    marker_path = f"{parent}{separator}.{name}.paireval"
    if exists(spark, marker_path):
        return
    if len(_list_statuses(spark, folder)):
        raise FileExistsError(
            f"{folder} holds files from elsewhere: choose another output folder"
        )
    write_bytes(spark, marker_path, b"")


class ScratchDir:
    """A uniquely named scratch directory, and therefore the only kind that is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _get_hadoop_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, using Spark's default file system and working directory."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: like ``to_qualified_uri``, but without percent-encoding."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_mount_uri(spark: SparkSession, folder: str) -> str:
    """Create a directory and return its URI on the underlying file system, resolving mounts."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the pyarrow file system and path for a qualified URI. Also works on executors."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def describe_file(spark: SparkSession, path: str) -> tuple[str, str, int]:
    """Return a file's qualified path, its URI as reported by Spark scans, and its size in bytes."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    qualified_path = status.getPath().toString()
    return (
        qualified_path,
        _hadoop_path(spark, qualified_path).toUri().toString(),
        status.getLen(),
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file. Raises ValueError if it is truncated or fails checksum verification."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _CORRUPTION_EXCEPTIONS:
            raise ValueError(f"{path} is damaged") from error
        raise


def read_parquet_footer(
    spark: SparkSession, path: str
) -> tuple[int, list[tuple[str, str]]]:
    """Return a Parquet file's row count, and the name and type declaration of each column.

    Unlike Spark's schema inference, this launches no job and supports any column names and types.
    Raises ValueError if the file has no valid footer.
    """
    input_file = getattr(spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
    input_file = input_file.fromPath(
        _hadoop_path(spark, path), spark._jsc.hadoopConfiguration()
    )
    try:
        reader = getattr(
            spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        ).open(input_file)
    except (Py4JJavaError, PySparkException) as error:
        raise ValueError("the file has no valid Parquet footer") from error
    with closing(reader):
        fields = reader.getFileMetaData().getSchema().getFields().toArray()
        return reader.getRecordCount(), [
            (field.getName(), field.toString()) for field in fields
        ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_placeholder(spark: SparkSession, path: str) -> None:
    """Write an empty file for pyarrow to overwrite. The parent directory must exist.

    No checksum is written and any stale one is removed, as Hadoop would otherwise reject the new
    content.
    """
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    resolved_path = fs.resolvePath(hadoop_path.getParent()).suffix(
        f"/{hadoop_path.getName()}"
    )
    fs_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    with closing(
        fs_class.newInstance(resolved_path.toUri(), spark._jsc.hadoopConfiguration())
    ) as uncached_fs:
        uncached_fs.setWriteChecksum(False)
        uncached_fs.create(resolved_path, True).close()


def read_json_file(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json_file(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a small, pretty-printed JSON file."""
    write_bytes(spark, path, json.dumps(record, indent=2, ensure_ascii=False).encode())


def _list_statuses(spark: SparkSession, folder: str) -> Sequence[Any]:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hadoop_path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
