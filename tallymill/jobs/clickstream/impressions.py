"""Parsing and analysis of impressions, stored on each event as an array of JSON strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
)

from tallymill.functions.text import split_camel_case
from tallymill.jobs.tables import read_for_parsing, read_table
from tallymill.operators.json_fields import infer_json_schema, json_leaf_types
from tallymill.operators.nested import (
    explode_outer,
    json_array_to_struct,
    optional_field,
)
from tallymill.sources.datasets import Days, Registry
from tallymill.sources.scratch import Scratch

PARSED_TABLE = "impressions_parsed"

# Maps each flattened column to its JSON path within an impression and its data type.
FLAT_FIELDS = {
    "item": ("item", "string"),
    "franchise": ("franchise", "string"),
    "price": ("price", "double"),
    "pos": ("pos", "bigint"),
    "badge": ("badge", "string"),
    "shelf_name": ("shelf.name", "string"),
    "shelf_row": ("shelf.row", "bigint"),
    "campaign_code": ("ad.campaign.code", "string"),
}


def raw_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode events into one row per unparsed impression, keeping events with no impressions."""
    return explode_outer(
        read_table(spark, data_dir, "store_events"),
        "impressions",
        ["event_id"],
        "impression",
    )


def impression_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the path and type of every field that occurs in at least one impression."""
    return json_leaf_types(
        _explode_impressions(read_for_parsing(spark, data_dir, "store_events")),
        "impression",
    )


def flat_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each impression into a typed row. Malformed impressions are kept with null fields."""
    paths = [*(path for path, _ in FLAT_FIELDS.values()), "tags"]
    parsed = _parsed(
        read_for_parsing(spark, data_dir, "store_events"), ["event_id"], paths
    )
    return parsed.select(
        "event_id",
        *(
            optional_field(parsed, PARSED_TABLE, *field).alias(name)
            for name, field in FLAT_FIELDS.items()
        ),
        array_size(optional_field(parsed, PARSED_TABLE, "tags", "array<string>")).alias(
            "tag_count"
        ),
    )


def franchise_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each franchise's CamelCase code, display name and impression count."""
    events = read_for_parsing(spark, data_dir, "store_events")
    franchises = json_array_to_struct(
        events, "impressions", [], schema="franchise string"
    ).select(f"{PARSED_TABLE}.*")
    counts = (
        franchises.groupBy("franchise")
        .agg(count("franchise").alias("impressions"))
        .filter("impressions > 0")
    )
    return counts.select(
        "franchise",
        split_camel_case("franchise").alias("franchise_name"),
        "impressions",
    )


def analyse_franchises(
    spark: SparkSession,
    registry: Registry,
    days: Days,
    scratch: Scratch,
    table_name: str = "franchise_exposure",
) -> DataFrame:
    """Count impressions, first-position impressions and distinct accounts per franchise and market.

    The result overwrites the scratch table `table_name`. Impressions are pre-aggregated by storefront, account and
    franchise code before the join and name formatting. Null franchises are filtered out after aggregation, because
    an earlier filter would make Spark parse each JSON string twice.
    """
    viewer_keys = ["storefront_id", "account_id"]
    parsed = _parsed(
        registry.load(spark, "store_events", days), viewer_keys, ["franchise", "pos"]
    )
    fields = (
        optional_field(parsed, PARSED_TABLE, *FLAT_FIELDS[field]).alias(field)
        for field in ("franchise", "pos")
    )
    impression_counts = (
        parsed.select(*viewer_keys, *fields)
        .groupBy(*viewer_keys, "franchise")
        .agg(
            count("franchise").alias("impressions"),
            count_if(col("pos") == 1).alias("first_place"),
        )
        .filter("impressions > 0")
    )
    totals = (F.sum(metric).alias(metric) for metric in ("impressions", "first_place"))
    exposure = (
        impression_counts.join(
            registry.load(spark, "storefronts"), "storefront_id", "left"
        )
        .groupBy("market", split_camel_case("franchise").alias("franchise_name"))
        .agg(*totals, count_distinct("account_id").alias("accounts"))
    )
    scratch.write(exposure, table_name)
    return scratch.read(spark, table_name)


def _parsed(
    events: DataFrame, passthrough_cols: list[str], paths: list[str]
) -> DataFrame:
    """Parse the given JSON paths from each impression, using a schema inferred from all impressions."""
    schema = infer_json_schema(_explode_impressions(events), "impression", only=paths)
    return json_array_to_struct(events, "impressions", passthrough_cols, schema=schema)


def _explode_impressions(events: DataFrame) -> DataFrame:
    return events.select(explode("impressions").alias("impression"))
