"""Read WARC archives and reassemble segmented records.

A record's segments may appear in any order and across files. They are grouped by origin id, sorted by segment number
and validated against the total length declared in the last segment. Only segments are shuffled: the files are
scanned once for segments and once for unsegmented records.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count_if,
    element_at,
    explode,
    greatest,
    length,
    lit,
    min_by,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions.columns import named
from tallymill.llm.lookups import Lookup
from tallymill.llm.rowwise import map_values
from tallymill.llm.warc import framing
from tallymill.parallelism import task_count
from tallymill.sources.files import Batches, list_files, map_with_filesystem

RowFactory = Callable[[dict[str, str], bytes], dict | None]

_RECORD_SCHEMA = "path string, fields map<string, string>, payload binary, error string"
_SEGMENT_SCHEMA = "path string, fields map<string, string>, block binary"
_SEGMENT_NUMBER_HEADER = "warc-segment-number"
_BASE32_SHA1 = re.compile(r"sha1:[A-Z2-7]{32}")
# WARC 1.0 wraps the target URI in angle brackets.
_BRACKETED = r"\A<(.*)>\z"
_ORIGINAL_PAGE_ID = "original_page_id"
_BATCH_BYTES = 4 << 20
_BYTES_PER_HEADER = 1 << 10


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files under a folder, returning one row per logical record.

    The columns are `path`, `record_id`, `record_type`, `url`, `page_id`, `refers_to`, all header `fields`, `payload`
    and `error`. The payload of an HTTP record is its transfer-decoded body; revisits have a null payload. Records
    with missing or conflicting segments, a length or digest mismatch, or malformed HTTP framing have an `error` and
    a null payload, as do segments without an id. A corrupt file yields the records before the corruption, plus one
    error row. Duplicate records are preserved, and an empty folder yields no rows.
    """
    archives = list_files(spark, folder).where(col("path").rlike(r"\.warc(\.gz)?\z"))
    files = archives.repartition(task_count(spark))

    def scan(make_row: RowFactory, schema: str) -> DataFrame:
        task = partial(
            _scan, make_row=make_row, schema=to_arrow_schema(StructType.fromDDL(schema))
        )
        return map_with_filesystem(files, folder, task, schema)

    records = scan(_record_row, _RECORD_SCHEMA).unionByName(
        _reassemble_segments(scan(_segment_row, _SEGMENT_SCHEMA))
    )
    fields = col("fields")
    return records.select(
        "path",
        coalesce(fields["warc-segment-origin-id"], fields["warc-record-id"]).alias(
            "record_id"
        ),
        fields["warc-type"].alias("record_type"),
        regexp_replace(fields["warc-target-uri"], _BRACKETED, "$1").alias("url"),
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        fields["warc-refers-to"].alias("refers_to"),
        "fields",
        "payload",
        "error",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` from the referenced response, whose page id is added as `original_page_id`.

    These values are null if the response is missing or every copy has an `error`. Other records bypass the join
    unchanged, with a null `original_page_id`. An existing column with that name is replaced. `records` is read more
    than once, so materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe(framing.REVISIT)
    revisits, non_revisits = (
        records.drop(_ORIGINAL_PAGE_ID).where(condition)
        for condition in (is_revisit, ~is_revisit)
    )
    candidates = non_revisits.where(col("error").isNull()).select(
        col("record_id").alias("refers_to"),
        col("page_id").alias(_ORIGINAL_PAGE_ID),
        *map(named, columns),
    )
    referenced_ids = Lookup.of(revisits.select("refers_to").distinct())
    responses = referenced_ids.join(
        candidates, ["refers_to"], "semi", spread_by="refers_to"
    )
    originals = Lookup.of(responses.dropDuplicates(["refers_to"]))
    resolved = originals.join(
        revisits.drop(*columns), ["refers_to"], "left", spread_by="record_id"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into complete records. Each group holds only the distinct segments of a single record."""
    fields = col("fields")
    segment_number = fields[_SEGMENT_NUMBER_HEADER].try_cast("int")
    declared_length = fields["warc-segment-total-length"].try_cast("long")
    segment = struct(
        segment_number.alias("number"), declared_length.alias("total"), "block"
    )
    groups = segments.groupBy(
        coalesce(fields["warc-segment-origin-id"], fields["warc-record-id"])
    ).agg(
        sort_array(collect_set(segment)).alias("segments"),
        min_by(struct("path", "fields"), zeroifnull(segment_number)).alias("first"),
        greatest(count_if(segment_number == 1), lit(1)).cast("int").alias("copies"),
    )
    actual_length = aggregate(
        "segments", lit(0).cast("long"), lambda acc, x: acc + length(x["block"])
    )
    expected_length = element_at("segments", -1)["total"]
    is_complete = (
        col("segments.number").eqNullSafe(sequence(lit(1), size("segments")))
        & expected_length.isNotNull()
    )
    error = when(~is_complete, "segments are missing or conflict").when(
        actual_length != expected_length, "the total length is wrong"
    )
    parts = struct(
        "first.fields", col("segments.block").alias("blocks"), error.alias("fault")
    )
    validated = groups.select("first.*", "copies", parts.alias("parts"))
    merged = map_values(
        validated,
        "parts",
        _merge_segments,
        "payload binary, error string",
        keep=["path", "fields", "copies"],
    )
    return merged.withColumn("copies", explode(array_repeat(lit(0), "copies"))).drop(
        "copies"
    )


def _scan(
    batches: Batches,
    filesystem: fs.FileSystem,
    root: str,
    make_row: RowFactory,
    schema: pa.Schema,
) -> Batches:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            for fields, block in _read_file_records(filesystem, f"{root}/{path}"):
                if row := make_row(fields, block):
                    rows.append({"path": path, "fields": fields, **row})
                    buffered_bytes += len(block) + _BYTES_PER_HEADER
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            if "error" in schema.names:
                rows.append({"path": path, "error": f"the file is damaged: {exc}"})
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file_records(
    filesystem: fs.FileSystem, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    with filesystem.open_input_stream(path, compression=None) as raw:
        yield from framing.parse_records(
            gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw)
        )


def _segment_row(fields: dict[str, str], block: bytes) -> dict | None:
    return (
        {"block": block}
        if _SEGMENT_NUMBER_HEADER in fields and _has_origin_id(fields)
        else None
    )


def _record_row(fields: dict[str, str], block: bytes) -> dict | None:
    if _SEGMENT_NUMBER_HEADER in fields:
        return (
            None if _has_origin_id(fields) else {"error": "a segment names no record"}
        )
    return dict(zip(("payload", "error"), _extract_payload(fields, block)))


def _has_origin_id(fields: dict[str, str]) -> bool:
    """Check for an id to group by. Segments without one would be merged into a single record across all files."""
    return bool(fields.get("warc-segment-origin-id", fields.get("warc-record-id")))


def _merge_segments(parts: dict) -> tuple[bytes | None, str | None]:
    return (
        (None, parts["fault"])
        if parts["fault"]
        else _extract_payload(dict(parts["fields"]), b"".join(parts["blocks"]))
    )


def _extract_payload(
    fields: dict[str, str], block: bytes
) -> tuple[bytes | None, str | None]:
    """Extract and validate the payload of a complete content block, returning `(payload, error)`."""
    if fields.get("warc-type") == framing.REVISIT:
        return None, None
    try:
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = framing.http_payload(block) if is_http else block
    except ValueError as exc:
        return None, str(exc)
    expected_digest = fields.get("warc-payload-digest", "")
    if _BASE32_SHA1.fullmatch(
        expected_digest
    ) and expected_digest != framing.labelled_digest(payload):
        # Many crawlers compute the digest over the raw body, including chunk sizes.
        if not is_http or expected_digest != framing.labelled_digest(
            framing.http_body(block)
        ):
            return None, "the payload digest is wrong"
    return payload, None
