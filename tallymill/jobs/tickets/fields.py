"""Column expressions for extracting and cleaning issue tracker fields."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower

from tallymill.functions.text import concat_nonempty, unwrap_text

# The tracker wraps groups and names in a prefix of these lengths and one closing character.
GROUP_PREFIX_LENGTH = 38
PERSON_PREFIX_LENGTH = 19

ANALYZE = "analyze"
VERIFY = "verify"
CLOSED = "closed"


def business_group(wrapped: bool = True) -> Column:
    """Return the business group that requested the ticket, or an empty string."""
    return _clean_name("event", GROUP_PREFIX_LENGTH, wrapped)


def person(column: str, wrapped: bool = True) -> Column:
    """Return the name in `owner` or `resolved_by`, or an empty string."""
    return _clean_name(column, PERSON_PREFIX_LENGTH, wrapped)


def assignees(wrapped: bool = True) -> Column:
    """Return the owner and resolver as a comma-separated string."""
    return concat_nonempty(person("owner", wrapped), person("resolved_by", wrapped))


def in_state(*states: str) -> Column:
    """Check whether the ticket's lowercased state is one of `states`."""
    return lower("state").isin(*states)


def day_of(column: str) -> Column:
    """Cast `created_at` or `modified_at` to a date."""
    return col(column).cast("date")


def _clean_name(column: str, prefix_length: int, wrapped: bool) -> Column:
    return unwrap_text(column, prefix_length) if wrapped else coalesce(column, lit(""))
