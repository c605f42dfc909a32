"""Search file contents for lines and marker-delimited blocks. All matching is literal."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, posexplode, size, substring_index

from tallymill.functions.text import count_literal, split_lines, split_literal


@dataclass(frozen=True)
class BlockMarkers:
    """The start and end delimiters of a block."""

    start: str
    end: str

    def __post_init__(self) -> None:
        if not self.start or not self.end or self.start in self.end:
            raise ValueError(
                "markers must not be empty, and the end marker must not contain the start marker"
            )


def split_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode a DataFrame of `path` and `text` into `path`, 1-based `line_no` and `line`."""
    lines = files.select("path", posexplode(split_lines("text")).alias("index", "line"))
    return lines.select(
        "path", (col("index").cast("bigint") + 1).alias("line_no"), "line"
    )


def grep_lines(files: DataFrame, include: str, exclude: str | None = None) -> DataFrame:
    """Return lines that contain `include` but not `exclude`. Files are filtered on `include` before splitting."""
    lines = split_numbered_lines(files.filter(col("text").contains(include))).filter(
        col("line").contains(include)
    )
    return lines.filter(~col("line").contains(exclude)) if exclude else lines


def extract_blocks(
    files: DataFrame, markers: BlockMarkers, include: str = ""
) -> DataFrame:
    """Extract blocks that contain `include`, from the start marker (inclusive) to the end marker (exclusive).

    A block that is not closed before the next start marker is skipped, so a missing marker never misaligns later
    blocks. `block_no` is the 1-based index among all start markers in the file.
    """
    text = col("text")
    segments = files.filter(
        text.contains(markers.start) & text.contains(include)
    ).select(
        "path",
        posexplode(split_literal(text, markers.start)).alias("block_no", "piece"),
    )
    closed_blocks = segments.filter(
        (col("block_no") > 0) & col("piece").contains(markers.end)
    )
    block = concat(lit(markers.start), substring_index("piece", markers.end, 1))
    return closed_blocks.select("path", "block_no", block.alias("block")).filter(
        col("block").contains(include)
    )


def count_markers(files: DataFrame, markers: BlockMarkers) -> DataFrame:
    """Count start markers, end markers and closed blocks in each file that contains a marker.

    `balanced` is true when start and end markers alternate in matched pairs.
    """
    text = col("text")
    closed_blocks = F.filter(
        split_literal(text, markers.start),
        lambda segment, i: (i > 0) & segment.contains(markers.end),
    )
    counts = files.filter(
        text.contains(markers.start) | text.contains(markers.end)
    ).select(
        "path",
        count_literal(text, markers.start).alias("starts"),
        count_literal(text, markers.end).alias("ends"),
        size(closed_blocks).cast("bigint").alias("blocks"),
    )
    return counts.withColumn(
        "balanced", (col("starts") == col("blocks")) & (col("ends") == col("blocks"))
    )
