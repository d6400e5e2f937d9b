"""Multi-member gzip files that Spark tasks write and read back by byte range.

Spark's built-in data sources cannot write raw bytes or read a byte range, so this uses pyarrow.
"""

import hashlib
import posixpath
import uuid
import zlib
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession

from paireval import storage

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class ArchiveFolder:
    """A directory accessible to all executors.

    pyarrow does not read the session's Hadoop configuration, so pass your own file system if it
    needs credentials or a custom endpoint.
    """

    file_system: FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Create an instance from a path or URI, resolved the same way as in Spark."""
        return cls(
            *storage.get_arrow_filesystem(storage.to_qualified_uri(spark, location))
        )

    def require_empty(self) -> None:
        """Raise ``FileExistsError`` if the directory is not empty."""
        if self.file_system.get_file_info(
            FileSelector(self.path, allow_not_found=True)
        ):
            raise FileExistsError(f"{self.path} is not empty: choose another folder")

    def create(self, name: str) -> pa.NativeFile:
        """Open a new file for writing."""
        path = f"{self.path}/{name}"
        self.file_system.create_dir(posixpath.dirname(path))
        return self.file_system.open_output_stream(path, compression=None)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self.file_system.open_input_file(f"{self.path}/{name}")


class GzipMemberWriter:
    """Writes gzip members to a temporary file and moves it into place once complete.

    The final name is derived from a content hash. A retried task therefore either overwrites its
    file with an identical one or writes a different file, so reported offsets remain valid.
    """

    def __init__(self, folder: ArchiveFolder) -> None:
        self._folder = folder
        self._unfinished = f"_unfinished/{uuid.uuid4().hex}"
        self._stream = folder.create(self._unfinished)
        self._digest = hashlib.blake2b(digest_size=16)
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its offset and length in the file."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self, name_pattern: str) -> str:
        """Close the file, move it to its final name and return that name."""
        self._stream.close()
        name = name_pattern.format(self._digest.hexdigest())
        file_system = self._folder.file_system
        root_dir = self._folder.path
        file_system.create_dir(posixpath.dirname(f"{root_dir}/{name}"))
        file_system.move(f"{root_dir}/{self._unfinished}", f"{root_dir}/{name}")
        return name


class GzipMemberReader:
    """Reads individual gzip members, keeping an LRU cache of open files."""

    def __init__(self, folder: ArchiveFolder) -> None:
        self._folder = folder
        self._files: dict[str, pa.NativeFile] = {}

    def read(self, name: str, offset: int, length: int) -> bytes:
        """Decompress the member at the given byte range. Raises ``ValueError`` if it is corrupt."""
        self._files[name] = file = self._files.pop(name, None) or self._folder.open(
            name
        )
        if len(self._files) > _MAX_OPEN_FILES:
            self._files.pop(next(iter(self._files))).close()
        try:
            return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
        except zlib.error as error:
            raise ValueError(f"{name} is damaged at byte {offset}") from error

    def close(self) -> None:
        """Close all open files."""
        while self._files:
            self._files.popitem()[1].close()
