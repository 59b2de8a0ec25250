"""A path abstraction for Spark readers and for the filesystem operations that Spark lacks.

Spark cannot list hidden files, choose an output file's name or rename a file. These operations use
Arrow filesystems, which also work inside tasks.
"""

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import islice
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

STAGING_PREFIX = ".draft-"
_CHUNK_BYTES = 8 * 2**20

_URI_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*)|(?=/))(.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "wasb": "abfs", "wasbs": "abfss"}


@dataclass(frozen=True)
class Location:
    """A file or directory, addressed by `uri` in Spark and by `filesystem` and `path` in Arrow."""

    uri: str
    filesystem: fs.FileSystem
    path: str

    def __truediv__(self, name: str) -> "Location":
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} is not a plain relative path")
        return Location(f"{self.uri}/{name}", self.filesystem, f"{self.path}/{name}")

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    @property
    def depth(self) -> int:
        """The number of path components in the URI."""
        return self.uri.count("/") - 2

    def exists(self) -> bool:
        """Return whether a file or directory exists at this location."""
        return self.filesystem.get_file_info(self.path).type != fs.FileType.NotFound

    def children(self) -> list[fs.FileInfo]:
        """List this directory non-recursively. Returns an empty list if it does not exist."""
        return self.filesystem.get_file_info(
            fs.FileSelector(self.path, allow_not_found=True)
        )

    def paged_children(self, page_size: int) -> Iterator[fs.FileInfo]:
        """Like `children`, but hold only one page in memory at a time on local or mounted filesystems.

        Other Arrow filesystems do not support pagination. Entries deleted during the listing are skipped.
        """
        if not isinstance(self.filesystem, fs.LocalFileSystem):
            yield from self.children()
            return
        with suppress(FileNotFoundError), os.scandir(self.path) as entries:
            while paths := [entry.path for entry in islice(entries, page_size)]:
                page = self.filesystem.get_file_info(paths)
                yield from (
                    child for child in page if child.type != fs.FileType.NotFound
                )

    def open(self) -> pa.NativeFile:
        """Open this file for random-access reading."""
        return self.filesystem.open_input_file(self.path)

    def read_range(self, start: int, stop: int) -> Iterator[bytes]:
        """Yield exactly the byte range [start, stop), in chunks of a few megabytes."""
        with self.open() as file:
            if file.size() < stop:
                raise OSError(f"{self.uri} has become shorter since it was listed")
            for offset in range(start, stop, _CHUNK_BYTES):
                yield file.read_at(min(_CHUNK_BYTES, stop - offset), offset)

    def length(self) -> int:
        """Return the file size in bytes."""
        with self.open() as file:
            return file.size()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self.filesystem.create_dir(self.path)

    def move_to(self, target: "Location") -> None:
        """Rename this file, atomically replacing `target` if it exists."""
        self.filesystem.create_dir(posixpath.dirname(target.path))
        self.filesystem.move(self.path, target.path)

    def fill(self, chunks: Iterable[bytes | pa.Buffer]) -> int:
        """Stream `chunks` to this file and return its size. The parent directory must exist."""
        with self.filesystem.open_output_stream(self.path, compression=None) as stream:
            return sum(map(stream.write, chunks))

    def write(self, name: str, chunks: Iterable[bytes | pa.Buffer]) -> None:
        """Atomically create or overwrite the file `name` under this directory.

        Each attempt writes its own staging file, so retried and speculative tasks cannot collide.
        """
        target = self / name
        staging_file = self / f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        self.make_folder()
        try:
            staging_file.fill(chunks)
            staging_file.move_to(target)
        except BaseException:
            with suppress(OSError):
                self.filesystem.delete_file(staging_file.path)
            raise

    @contextmanager
    def drafts(self) -> Iterator["Location"]:
        """Yield a new staging subdirectory for files to be renamed into place, and delete it on exit."""
        staging_dir = self / f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        staging_dir.make_folder()
        try:
            yield staging_dir
        finally:
            # Best-effort cleanup: a killed task may still be writing here, which should not fail the job.
            with suppress(OSError):
                self.filesystem.delete_dir(staging_dir.path)

    def read_json(self) -> Any:
        """Read and parse this JSON file. Intended for small files."""
        with self.open() as file:
            return json.loads(file.read())

    def write_json(self, name: str, content: Any) -> None:
        """Atomically create or overwrite the JSON file `name` under this directory."""
        self.write(name, [json.dumps(content, indent=1).encode()])


PathLike = Location | str | os.PathLike


def resolve_location(spark: SparkSession, location: PathLike) -> Location:
    """Resolve a URI, or a plain path on the session's default filesystem, as Spark would."""
    if isinstance(location, Location):
        return location
    uri = os.fspath(location)
    if not _URI_PATTERN.fullmatch(uri):
        uri = _qualify_path(spark, uri)
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups(default="")
    path = posixpath.normpath("/" + path.lstrip("/"))
    arrow_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    filesystem, arrow_path = fs.FileSystem.from_uri(arrow_uri)
    return Location(
        f"{scheme}://{authority}{path.rstrip('/')}", filesystem, arrow_path.rstrip("/")
    )


def _qualify_path(spark: SparkSession, path: str) -> str:
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or a URI")
    return default_fs.rstrip("/") + path
