"""Queries that run each corpus operator on its full input table, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from tallymill.llm.bpe import Codec, round_trip
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.language import fit_languages, identify_languages
from tallymill.llm.pii import default_detector, find_personal_data
from tallymill.llm.pii.patterns import BASE_KINDS
from tallymill.llm.quality import QualityModel, fit_quality, score_quality
from tallymill.llm.sharding import assign_shards
from tallymill.llm.simhash import near_duplicate_groups
from tallymill.llm.tables import read_documents, read_table
from tallymill.llm.training import in_fold
from tallymill.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from tallymill.llm.warc import read_archives, resolve_revisits, write_archives
from tallymill.session import create_local_dataframe
from tallymill.workspace import materialize, work_folder

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Holdout splits, as (number of folds, held-out fold).
_LANGUAGE_FOLD = (4, 2)
_QUALITY_FOLD = (3, 1)
_ID_BYTES = 8


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    is_held_out = in_fold(*_LANGUAGE_FOLD)
    model = fit_languages(read_table(spark, data_dir, "documents").filter(~is_held_out))
    predictions_df = identify_languages(
        read_documents(spark, data_dir), model, keep=["doc_id"]
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 24, seed: int = 0
) -> DataFrame:
    """Assign documents to shards stratified by source, and report each document's size and text CRC-32.

    Shards are balanced by row count, so `law` is `rows`. Adding a shard moves the boundaries, so `grown_shard` is
    null. Duplicate texts are assigned independently and can be identified by checksum. Null text counts as 0 bytes.
    """
    text = coalesce("text", lit(""))
    doc_stats_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + _ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        "source",
    )
    sharded_df = assign_shards(
        materialize(doc_stats_df, "sizes"),
        shards,
        identity=["doc_id", "text_crc32"],
        seed=seed,
    )
    balancing_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balancing_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with per-kind counts and a digest of the base spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    return find_personal_data(
        read_documents(spark, data_dir), default_detector(), keep=["doc_id"]
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents contaminated by a benchmark item, with the item, the similarity and the match position."""
    return find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded text."""
    return tokenize_documents(read_documents(spark, data_dir), Codec(vocabulary)).drop(
        "token_ids"
    )


def tokenize_documents(docs_df: DataFrame, codec: Codec) -> DataFrame:
    """Return each document's `token_ids`, token count, and SHA-256 digests of the ids and the decoded text."""
    return round_trip(docs_df, codec, keep=["doc_id"]).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL. Pages that match no rule are allowed."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages_df, create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and list the records. Revisits report the original response's payload."""
    archive_dir = work_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = read_archives(spark, archive_dir).withColumns(
        {
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )
    index_df = materialize(
        records_df.drop("path", "url", "fields", "payload"), "archive-index"
    )
    resolved_df = resolve_revisits(index_df, ["payload_bytes", "payload_digest"])
    refers_to = col("original_page_id").alias("refers_to")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "error"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the documents are `held_out` of training to measure accuracy."""
    scored_df = score_quality(
        read_documents(spark, data_dir), quality_model(spark, data_dir), keep=["doc_id"]
    )
    return scored_df.select(
        "doc_id", in_fold(*_QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents that are not held out."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*_QUALITY_FOLD)
    )
    return fit_quality(read_table(spark, data_dir, "documents"), train_labels_df)
