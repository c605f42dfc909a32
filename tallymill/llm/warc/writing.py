"""Write pages to WARC archives with payload deduplication."""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tallymill import storage
from tallymill.llm.lookups import Lookup
from tallymill.llm.rowwise import sliced
from tallymill.llm.warc import framing
from tallymill.sources.files import Batches, map_with_filesystem

# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_UNKNOWN_URL = "about:blank"
_URL_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x21), *b"<>", 0x7F)}
_GZIP_WBITS = 31


@dataclass(frozen=True)
class Layout:
    """Writer options: deduplicate payloads of at least `revisit_bytes`, and segment blocks over `segment_bytes`."""

    revisit_bytes: int = 1000
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    gzip_level: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    layout: Layout = Layout(),
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder, and return the number of files.

    Among pages with identical payloads of at least `layout.revisit_bytes`, the one with the largest id, then URL, is
    written as a response and the rest as revisits. Null ids sort lowest. Duplicate rows produce duplicate records
    with the same record id. Null `html` becomes an empty payload, a null or empty URL is written as `about:blank`,
    and whitespace and angle brackets in URLs are percent-encoded. Other columns are ignored, and empty input
    produces an empty folder.

    Each task writes one `.warc.gz` file with one gzip member per record. The file is named after the partition and
    published only when complete, so a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    if storage.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(spark, folder)
    payload = coalesce("html", lit("")).cast("binary")
    content_hash = when(
        length(payload) >= layout.revisit_bytes, unhex(sha2(payload, 256))
    )
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )

    original_page = F.max(
        struct(col("page_id").alias("original_id"), col("url").alias("original_url"))
    )
    content_groups = captures.groupBy("content").agg(
        original_page.alias("last"), (count("content") > 1).alias("repeated")
    )
    originals = Lookup.of(
        content_groups.filter("repeated").select("content", "repeated", "last.*")
    )
    annotated = originals.join(captures, ["content"], "left", spread_by="page_id").drop(
        "content"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return map_with_filesystem(
        annotated, folder, partial(_write_file, layout=layout, date=date), "path string"
    ).count()


def _write_file(
    batches: Batches, filesystem: fs.FileSystem, root: str, layout: Layout, date: str
) -> Batches:
    pages = (page for batch in sliced(batches) for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    with storage.publishing(filesystem, f"{root}/{filename}") as stream:
        for page in chain([first_page], pages):
            for record in _build_page_records(page, layout, date):
                stream.write(zlib.compress(record, layout.gzip_level, _GZIP_WBITS))
    yield pa.record_batch({"path": [filename]})


def _build_page_records(page: dict, layout: Layout, date: str) -> Iterator[bytes]:
    """Yield a page's revisit record, or its response record followed by any continuation records."""
    digest = framing.labelled_digest(page["payload"])
    record_id = _record_id(page["page_id"], page["url"], digest)
    original_record_id = (
        _record_id(page["original_id"], page["original_url"], digest)
        if page["repeated"]
        else record_id
    )
    common_fields = {"WARC-Date": date, "WARC-Target-URI": _target_uri(page["url"])}
    header_fields = {
        "WARC-Type": (
            framing.RESPONSE if original_record_id == record_id else framing.REVISIT
        ),
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
    }
    if original_record_id != record_id:
        reference_fields = {
            "WARC-Refers-To": original_record_id,
            "WARC-Refers-To-Target-URI": _target_uri(page["original_url"]),
        }
        yield framing.serialize_record(
            {**header_fields, "WARC-Profile": _REVISIT_PROFILE, **reference_fields},
            framing.HTTP_HEADERS,
        )
        return

    block = framing.build_chunked_response(page["payload"], layout.chunk_bytes)
    first_segment, *continuations = framing.cut(block, layout.segment_bytes)
    yield framing.serialize_record(
        {**header_fields, "WARC-Segment-Number": 1 if continuations else None},
        first_segment,
    )
    for segment_number, segment in enumerate(continuations, start=2):
        fields = {
            "WARC-Type": framing.CONTINUATION,
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(continuations) else None
            ),
        }
        yield framing.serialize_record(fields, segment)


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic id from a record's content, so revisits can reference responses from other tasks."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return (url or _UNKNOWN_URL).translate(_URL_ESCAPES)
