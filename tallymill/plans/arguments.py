"""Read and parse positional arguments for SQL jobs."""

import re
from contextlib import suppress
from datetime import UTC, date, datetime
from decimal import Decimal
from zoneinfo import ZoneInfo

from tallymill.storage import SettingsFile, read_settings_lines

NO_FILE_VALUES = (None, "", "NA")
BUSINESS_TIMEZONE = "America/Los_Angeles"


def read_arguments(
    source: SettingsFile | None,
    now: datetime | None = None,
    tz: str = BUSINESS_TIMEZONE,
) -> list[str]:
    """Read one argument per line, defaulting to today's date in `tz` if `source` is unset, `NA` or an empty file.

    `now` overrides the current time; a naive datetime is treated as UTC.
    """
    arguments = [] if source in NO_FILE_VALUES else read_settings_lines(source)
    if arguments:
        return arguments
    now = now or datetime.now(UTC)
    return [
        now.replace(tzinfo=now.tzinfo or UTC)
        .astimezone(ZoneInfo(tz))
        .date()
        .isoformat()
    ]


def parse_argument(argument: object) -> object:
    """Parse a string argument as a date or number where possible. Codes with leading zeros remain strings."""
    if not isinstance(argument, str):
        return argument
    if re.fullmatch(r"-?(0|[1-9][0-9]{0,17})", argument):
        return int(argument)
    if re.fullmatch(r"-?(0|[1-9][0-9]{0,19})(\.[0-9]{1,18})?", argument):
        return Decimal(argument)
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", argument):
        with suppress(ValueError):
            return date.fromisoformat(argument)
    return argument
