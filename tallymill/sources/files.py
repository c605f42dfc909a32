"""List, read and write whole files in Spark tasks, as rows of `path` and `content`.

Spark's file sources skip empty files and names that start with `_` or `.`, treat brackets as glob patterns, and
generate their own output names. Jobs that must process every file and preserve its name use this module instead.
Paths are relative to a root directory that is accessible to all executors.
"""

import errno
import posixpath
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallymill import storage
from tallymill.operators.selection import union_all
from tallymill.parallelism import repartition_by_hash, task_count
from tallymill.session import ship_package, create_local_dataframe
from tallymill.workspace import checkpoint_with_metric

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 32 << 20
_BATCH_PATHS = 10_000


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list each file's `path`, skipping partial files. Directories at each depth are listed in parallel."""
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    dirs_df = create_local_dataframe(spark, [("",)], "path string")
    pending_count = 1
    level_dfs = []
    while pending_count:
        repartitioned_df = repartition_by_hash(
            dirs_df, "path", min(pending_count, task_count(spark))
        )
        listing_df = map_with_filesystem(
            repartitioned_df,
            root,
            _list_folder_entries,
            "path string, is_folder boolean",
        )
        entries_df, pending_count = checkpoint_with_metric(
            listing_df, count_if("is_folder")
        )
        dirs_df = entries_df.filter("is_folder")
        level_dfs.append(entries_df)
    return union_all(*level_dfs).filter(~col("is_folder")).select("path")


def read_files(paths_df: DataFrame, root: str, tasks: int | None = None) -> DataFrame:
    """Read each `path` into a binary `content` column, which is null if there is no such file under `root`."""
    schema = paths_df.withColumn("content", lit(None).cast("binary")).schema
    return map_with_filesystem(
        repartition_by_hash(paths_df, "path", tasks), root, _read_batches, schema
    )


def write_files(files_df: DataFrame, root: str) -> int:
    """Write each row's `content` to its `path` and return the number of files. Paths must stay within `root`."""
    storage.make_folder(files_df.sparkSession, root)
    contents_df = files_df.select("path", col("content").cast("binary"))
    return map_with_filesystem(contents_df, root, _write_batches, "path string").count()


def map_with_filesystem(
    df: DataFrame,
    root: str,
    func: Callable[[Batches, fs.FileSystem, str], Batches],
    schema,
) -> DataFrame:
    """Apply `func(batches, filesystem, root_path)` to each partition."""
    ship_package(df.sparkSession)
    uri = storage.qualify(df.sparkSession, root)
    return df.mapInArrow(lambda batches: func(batches, *storage.resolve(uri)), schema)


def _list_folder_entries(
    batches: Batches, filesystem: fs.FileSystem, root: str
) -> Batches:
    for batch in batches:
        for directory in batch["path"].to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{directory}".rstrip("/"))
            )
            complete_entries = (
                entry
                for entry in entries
                if not entry.base_name.endswith(storage.PARTIAL_FILE_SUFFIX)
            )
            for chunk in batched(complete_entries, _BATCH_PATHS):
                paths = [posixpath.join(directory, entry.base_name) for entry in chunk]
                directory_flags = [
                    entry.type == fs.FileType.Directory for entry in chunk
                ]
                yield pa.record_batch({"path": paths, "is_folder": directory_flags})


def _read_batches(batches: Batches, filesystem: fs.FileSystem, root: str) -> Batches:
    def read_content(path: str) -> bytes | None:
        if not storage.is_safe_relative_path(path) or not _is_file(
            filesystem, f"{root}/{path}"
        ):
            return None
        with filesystem.open_input_file(f"{root}/{path}") as stream:
            return stream.read()

    for batch in batches:
        offset = 0
        for contents in _chunk_contents(map(read_content, batch["path"].to_pylist())):
            yield batch.slice(offset, len(contents)).append_column(
                "content", pa.array(contents, pa.binary())
            )
            offset += len(contents)


def _is_file(filesystem: fs.FileSystem, path: str) -> bool:
    try:
        return filesystem.get_file_info(path).is_file
    except OSError as error:
        if error.errno != errno.ENAMETOOLONG:
            raise
        return False


def _chunk_contents(contents: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    chunk, chunk_bytes = [], 0
    for content in contents:
        chunk.append(content)
        chunk_bytes += len(content or b"")
        if chunk_bytes >= _BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _write_batches(batches: Batches, filesystem: fs.FileSystem, root: str) -> Batches:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if not storage.is_safe_relative_path(path):
                raise ValueError(
                    f"{path!r} does not name a file inside the output folder"
                )
            with storage.publishing(filesystem, f"{root}/{path}") as stream:
                stream.write(content.as_py())
        yield batch.select(["path"])
