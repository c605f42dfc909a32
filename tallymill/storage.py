"""File I/O not covered by Spark's readers and writers, such as reading settings and writing to exact file names.

All access goes through PyArrow filesystems, so the same code runs on the driver and on executors,
against mounted folders, HDFS and object stores.
"""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from importlib.resources.abc import Traversable
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

Location = str | os.PathLike
SettingsFile = Location | Traversable

PARTIAL_FILE_SUFFIX = ".tallymill-partial"

_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?=/)(?://([^/]*))?(.*)", re.DOTALL)
_CHUNK_CHARS = 4 << 20
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def is_absolute(location: str) -> bool:
    """Return whether a location is a URI or an absolute path."""
    return location.startswith("/") or bool(_URI.fullmatch(location))


def is_safe_relative_path(relative_path: str) -> bool:
    """Return whether a relative path stays inside its base folder, with no empty, `.` or `..` segments."""
    return "\0" not in relative_path and {"", ".", ".."}.isdisjoint(
        relative_path.split("/")
    )


def qualify(spark: SparkSession, location: Location) -> str:
    """Return a location's fully qualified URI as Spark would resolve it, so that executors use the same path."""
    location = os.fspath(location)
    if _URI.fullmatch(location):
        return location
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(location)}"
    return default_fs.rstrip("/") + posixpath.join(
        "/user", spark.sparkContext.sparkUser(), location
    )


def resolve(location: Location) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a `(filesystem, path)` pair. Paths without a scheme are treated as local."""
    uri_match = _URI.fullmatch(os.fspath(location))
    if not uri_match:
        return fs.LocalFileSystem(), os.path.abspath(location)
    scheme, authority, path = uri_match.groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), posixpath.normpath(path)
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path.rstrip('/'))}"
    )


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or folder exists at a location."""
    filesystem, path = resolve(qualify(spark, location))
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def overlap(spark: SparkSession, first: Location, second: Location) -> bool:
    """Return whether two folders are the same or one contains the other."""
    (filesystem, path), (other_filesystem, other_path) = (
        resolve(qualify(spark, folder)) for folder in (first, second)
    )
    return filesystem == other_filesystem and posixpath.commonpath(
        [path, other_path]
    ) in (path, other_path)


def list_child_names(spark: SparkSession, folder: Location) -> list[str]:
    """List the names of a folder's direct children. Return an empty list if the folder does not exist."""
    filesystem, path = resolve(qualify(spark, folder))
    return [
        entry.base_name
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    ]


def make_folder(spark: SparkSession, folder: Location) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve(qualify(spark, folder))
    filesystem.create_dir(path)


def read_in_chunks(source: SettingsFile) -> Iterator[str]:
    """Read a UTF-8 file in chunks from a local path, URI or package resource, preserving line endings."""
    if isinstance(source, str | os.PathLike):
        filesystem, path = resolve(source)
        stream = filesystem.open_input_file(path)
    else:
        stream = source.open("rb")
    with io.TextIOWrapper(stream, "utf-8-sig", newline="") as reader:
        while chunk := reader.read(_CHUNK_CHARS):
            yield chunk


def read_settings(source: SettingsFile) -> str:
    """Read an entire UTF-8 file, such as a config file or a rule list."""
    return "".join(read_in_chunks(source))


def read_settings_lines(source: SettingsFile) -> list[str]:
    """Read a settings file and split it into lines on LF, CRLF or CR."""
    lines = re.split(r"\r\n|\r|\n", read_settings(source))
    return lines if lines[-1] else lines[:-1]


@contextmanager
def publishing(filesystem: fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Yield an output stream to a temporary file, then rename the file to `path` on success.

    This ensures that a failed or retried task never leaves a partial file at `path`.
    """
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}{PARTIAL_FILE_SUFFIX}"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path) as stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def write_text(spark: SparkSession, location: Location, text: str) -> None:
    """Write a small UTF-8 text file."""
    with publishing(*resolve(qualify(spark, location))) as stream:
        stream.write(text.encode())
