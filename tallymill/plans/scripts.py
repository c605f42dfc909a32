"""Parse Spark SQL scripts and run their statements in order.

A statement ends at a semicolon and may start with a label: either single-line text immediately followed by `-->`, as
in `US, weekly-->SELECT ...`, or a single word separated from it by whitespace, as in `q1 -->SELECT ...`.

Arguments are bound as query parameters, never interpolated into the SQL. `{0}` is the first argument parsed as a date,
number or string, and `'{0}'` is the same argument as a string, including within a longer literal. Inside a string,
`{{0}}` produces a literal `{0}`.
"""

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.arguments import parse_argument
from tallymill.storage import SettingsFile, read_in_chunks

log = logging.getLogger(__name__)

# Matches a label and its `-->`. An arrow in a string or comment does not end a label; apostrophes in words are allowed.
LABEL = (
    r"""((?:[^\r\n;'"`/-]|-(?!-)|/(?!\*)|(?<=\w)(?<!\b[rRxX])'|'[^'\r\n;]*'|"[^"\r\n;]*")++(?<!\s)"""
    r"""|(?:[^\s;'"`-]|-(?!-))++[ \t]++)-->"""
)

_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\]++|\\.|{quote}{quote})*{quote}" for quote in "'\""
)
_RAW_STRING_OR_IDENTIFIER = r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|`[^`]*`"""
_COMMENT = r"--[^\r\n]*|/\*(?>/\*.*?\*/|(?!/\*).)*?\*/"
_STATEMENT = re.compile(
    rf"(?:{_RAW_STRING_OR_IDENTIFIER}|{_STRING}|{_COMMENT}|[^;])*+", re.DOTALL
)
# Like _STATEMENT, but stops at an unterminated quote or comment, which may continue in the next chunk.
_COMPLETE_TOKENS = re.compile(
    rf"""(?:[^;'"`/rR-]++|{_RAW_STRING_OR_IDENTIFIER}|{_STRING}|{_COMMENT}|/(?!\*)|[rR-])*+""",
    re.DOTALL,
)
_BLANK = re.compile(rf"(?:\s|{_COMMENT})*+", re.DOTALL)
_LABEL = re.compile(LABEL)
_PLACEHOLDER = re.compile(
    rf"{_RAW_STRING_OR_IDENTIFIER}|{_COMMENT}|(?:\b(?P<type>DATE|TIMESTAMP(?:_[LN]TZ)?)\s*)?(?P<string>{_STRING})|\{{(?P<index>\d+)\}}",
    re.DOTALL | re.IGNORECASE,
)
_SET_STATEMENT = re.compile(rf"{_BLANK.pattern}SET\b", re.DOTALL | re.IGNORECASE)
_STRING_PLACEHOLDER = re.compile(r"\{(\{\d+\})\}|\{(\d+)\}")


@dataclass(frozen=True)
class Statement:
    """A SQL statement and its 1-based position in the script. If unlabelled, it gets a label like `statement 4`."""

    label: str
    sql: str
    number: int = field(default=0, compare=False)
    is_labelled: bool = field(default=True, compare=False)


class StatementFailed(RuntimeError):
    """Raised when a statement fails. Earlier statements are not rolled back, and later ones are not run."""

    def __init__(self, statement: Statement, cause: Exception):
        super().__init__(f"{statement.label} failed: {cause}")
        self.statement = statement


def iter_statements(chunks: Iterable[str]) -> Iterator[Statement]:
    """Split a script on semicolons outside quotes and comments, skipping empty statements.

    Chunk boundaries may fall anywhere in the script. Only the current chunk and statement are held in memory.
    """
    buffer, position, number = "", 0, 0
    for chunk in chain(chunks, [None]):
        buffer = buffer[position:] + (chunk or "")
        position = 0
        is_eof = chunk is None
        while position < len(buffer):
            start = _BLANK.match(buffer, position).end()
            label_match = _LABEL.match(buffer, start)
            body = (_STATEMENT if is_eof else _COMPLETE_TOKENS).match(
                buffer, label_match.end() if label_match else start
            )
            if not is_eof and not buffer.startswith(";", body.end()):
                break
            if not _BLANK.fullmatch(body[0]):
                number += 1
                label = label_match[1].strip() if label_match else f"statement {number}"
                yield Statement(label, body[0].strip(), number, bool(label_match))
            position = body.end() + 1


def split_script(text: str) -> list[Statement]:
    """Split script text into a list of statements."""
    return list(iter_statements([text]))


def read_script(source: SettingsFile) -> Iterator[Statement]:
    """Stream statements from a script file of any size."""
    return iter_statements(read_in_chunks(source))


def run_sql(
    spark: SparkSession, sql: str, arguments: Sequence[object] = ()
) -> DataFrame:
    """Run one statement with its placeholders bound. Spark executes commands eagerly and queries lazily."""
    params = {}

    def get_argument(index: str) -> object:
        if int(index) >= len(arguments):
            raise ValueError(
                f"there is no argument for {{{index}}}; {len(arguments)} given"
            )
        return arguments[int(index)]

    def bind_param(value: object) -> str:
        name = f"p{len(params)}"
        params[name] = value
        return f" :{name} "

    def replace_placeholder(token: re.Match) -> str:
        if token["index"]:
            return bind_param(parse_argument(get_argument(token["index"])))
        if not _STRING_PLACEHOLDER.search(token["string"] or ""):
            return token[0]
        template = _string_value(spark, token["string"])
        marker = bind_param(
            _STRING_PLACEHOLDER.sub(
                lambda match: match[1] or str(get_argument(match[2])), template
            )
        )
        return f"CAST({marker} AS {token['type']})" if token["type"] else marker

    return spark.sql(_PLACEHOLDER.sub(replace_placeholder, sql), params or None)


def _string_value(spark: SparkSession, literal: str) -> str:
    """Return the value of a SQL string literal, using Spark to decode any escape sequences."""
    text = literal[1:-1]
    return (
        spark.sql(f"VALUES ({literal})").first()[0]
        if "\\" in text or literal[0] in text
        else text
    )


def discard_result(statement: Statement, result: DataFrame) -> None:
    """Fully execute a query with the noop sink to surface errors without collecting its rows."""
    result.write.format("noop").mode("append").save()


def run_statements(
    spark: SparkSession,
    statements: Iterable[Statement],
    arguments: Sequence[object] = (),
    on_result: Callable[[Statement, DataFrame], None] = discard_result,
    before_each: Callable[[Statement], None] | None = None,
) -> None:
    """Run statements in order and stop at the first failure.

    `on_result` is called for each result that has columns, except the output of SET statements.
    """
    for statement in statements:
        log.info("running %s", statement.label)
        try:
            if before_each:
                before_each(statement)
            result = run_sql(spark, statement.sql, arguments)
            if result.columns and not _SET_STATEMENT.match(statement.sql):
                on_result(statement, result)
            else:
                log.info("%s has no result columns", statement.label)
        except Exception as error:
            raise StatementFailed(statement, error) from error


def run_script(
    spark: SparkSession, script: SettingsFile, arguments: Sequence[object] = ()
) -> None:
    """Run a script file, discarding query results."""
    run_statements(spark, read_script(script), arguments)


def log_progress(batch: int, batches: int) -> None:
    """Log the start of a batch."""
    log.info("running batch %d/%d", batch, batches)


def run_in_batches(
    spark: SparkSession,
    statements: Sequence[Statement | str],
    batch_size: int,
    on_progress: Callable[[int, int], None] = log_progress,
) -> None:
    """Run load statements in order, calling `on_progress` before each batch of `batch_size` statements."""
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    labelled = [
        Statement(f"statement {n}", s) if isinstance(s, str) else s
        for n, s in enumerate(statements, start=1)
    ]
    batch_starts = range(0, len(labelled), batch_size)
    for batch, start in enumerate(batch_starts, start=1):
        on_progress(batch, len(batch_starts))
        run_statements(spark, labelled[start : start + batch_size])
