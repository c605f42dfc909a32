"""Search term analysis for store events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lower

from tallymill.functions.text import (
    is_alphabetical,
    is_ascii_word,
    split_words,
    strip_newlines,
)
from tallymill.jobs.tables import read_table
from tallymill.operators.counts import count_by_category, distinct_values
from tallymill.plans.views import preview, register_views

TERMS_BY_POPULARITY = """
SELECT search_term, count(*) AS searches, count(DISTINCT account_id) AS accounts
FROM store_events
WHERE search_term IS NOT NULL
GROUP BY search_term
ORDER BY searches DESC, search_term
"""


def distinct_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct search terms."""
    return distinct_values(read_table(spark, data_dir, "store_events"), "search_term")


def terms_per_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with a search term by store tab."""
    return count_by_category(
        read_table(spark, data_dir, "store_events"), "tab", "search_term", "terms"
    )


def one_line_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip newlines from each event's search term for export."""
    events = read_table(spark, data_dir, "store_events")
    return events.select("event_id", strip_newlines("search_term").alias("one_line"))


def commonest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ten most frequent search terms."""
    register_views({"store_events": read_table(spark, data_dir, "store_events")})
    return preview(spark, TERMS_BY_POPULARITY)


def alphabetical_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowercased words in search terms and check whether each distinct word is in alphabetical order."""
    words = read_table(spark, data_dir, "store_events").select(
        explode(split_words("search_term")).alias("word")
    )
    counts = words.groupBy(lower("word").alias("word")).agg(
        count("*").alias("occurrences")
    )
    return counts.withColumns(
        {"is_alpha": is_ascii_word("word"), "is_ordered": is_alphabetical("word")}
    )
