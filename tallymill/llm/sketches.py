"""Document fingerprints for paragraph-level diffs, based on invertible Bloom lookup tables (IBLTs).

Each paragraph's 64-bit digest is inserted into one cell in each of three sketch rows. A cell stores a count, the XOR
of its digests and the XOR of their checksums. Subtracting two sketches cancels all shared paragraphs. The difference
is decoded by peeling: a pure cell holds a single digest, and removing that digest from its other cells exposes more
pure cells. If peeling stalls, both sketches are rebuilt at four times the width.

All operations are row-level column expressions, so there is no shuffle. Only non-empty cells are stored, and they
are merged by sorting, so a pass over `n` paragraphs takes `O(n log n)` time regardless of the width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    pmod,
    raise_error,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallymill.functions.columns import ColumnOrName, as_column, named
from tallymill.llm.arrays import let, array_range
from tallymill.llm.rowwise import exclude_names

DEFAULT_WIDTH = 16

_SKETCH_ROWS = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_RETRIES = 14
_PEELING_PASSES = 24
_CHECKSUM_SEED = -1


def paragraph_digests(text: ColumnOrName) -> Column:
    """Return the XXH64 hash of each distinct paragraph (non-empty line). Null text yields an empty array."""
    lines = split(
        replace(coalesce(as_column(text), lit("")), lit("\r"), lit("\n")), "\n"
    )
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def sketch(text: ColumnOrName, width: int = DEFAULT_WIDTH) -> Column:
    """Build a sketch with `width` cells per row. It holds the `cells` and the `digests` needed to resize it."""
    width_col = lit(width).cast("long")

    def build_sketch(digests: Column) -> Column:
        return struct(
            width_col.alias("width"),
            _cells(digests, width_col).alias("cells"),
            digests.alias("digests"),
        )

    return let(paragraph_digests(text), build_sketch)


def fingerprint(sketch_col: ColumnOrName) -> Column:
    """Serialize a sketch as its width and each non-empty cell's `place:count:digest:checksum`, in hex.

    The output length is bounded by the width. Texts with the same set of paragraphs have the same fingerprint.
    """

    def serialize(bound_sketch: Column) -> Column:
        cells = transform(
            bound_sketch["cells"],
            lambda cell: concat_ws(
                ":",
                *(
                    F.hex(cell[name])
                    for name in ("place", "count", "digest", "checksum")
                ),
            ),
        )
        return lower(concat_ws(" ", F.hex(bound_sketch["width"]), cells))

    return let(as_column(sketch_col), serialize)


def difference(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Compute the difference between two sketches of the same width.

    The result contains the sorted digests of the `removed` and `added` paragraphs, the `width` at which decoding
    succeeded, and `likeness`: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def decode(pair: Column) -> Column:
        def try_decode(previous: Column, retry: Column) -> Column:
            def decode_at_width(width: Column) -> Column:
                old_cells, new_cells = (
                    when(retry == 0, side["cells"]).otherwise(
                        _cells(side["digests"], width)
                    )
                    for side in (pair["old"], pair["new"])
                )
                return _peel(_subtract(old_cells, new_cells), width)

            next_width = when(retry == 0, pair["old"]["width"]).otherwise(
                previous["width"] * _WIDTH_GROWTH_FACTOR
            )
            return when(
                (retry > 0) & (size(previous["cells"]) == 0), previous
            ).otherwise(let(next_width, decode_at_width))

        initial_state = _initial_peeling_state(
            pair["old"]["cells"], pair["old"]["width"]
        )
        retries = sequence(lit(0), lit(_MAX_RETRIES))
        return aggregate(
            retries,
            initial_state,
            try_decode,
            lambda state: _build_report(state, size(pair["old"]["digests"])),
        )

    return let(struct(as_column(old).alias("old"), as_column(new).alias("new")), decode)


def compare_versions(
    versions: DataFrame, base: str, *others: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add `<column>_fingerprint` for each text column, and `<other>_difference` against `base` for each of `others`.

    Null text is treated as empty. Rows are processed independently, so duplicates are preserved and empty input
    yields empty output. Existing columns with the same names as the output columns are replaced.
    """
    sketch_aliases = {
        name: f"sketch_{index}" for index, name in enumerate([base, *others])
    }
    new_columns = {
        f"{name}_fingerprint": fingerprint(alias)
        for name, alias in sketch_aliases.items()
    }
    new_columns |= {
        f"{name}_difference": difference(sketch_aliases[base], sketch_aliases[name])
        for name in others
    }
    row = struct(*map(named, exclude_names(versions.columns, new_columns))).alias("row")
    sketches = versions.select(
        row,
        *(
            sketch(named(name), width).alias(alias)
            for name, alias in sketch_aliases.items()
        ),
    )
    return sketches.select(
        "row.*", *(column.alias(name) for name, column in new_columns.items())
    )


def _cell(index: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(lit(_CHECKSUM_SEED), digest)


def _cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Return one cell entry per digest and sketch row."""

    def build_entries(digest: Column) -> Column:
        indices = (
            row * width + pmod(xxhash64(lit(row), digest), width)
            for row in range(_SKETCH_ROWS)
        )
        return array(
            *(_cell(index, lit(count), digest, _checksum(digest)) for index in indices)
        )

    return flatten(transform(digests, build_entries))


def _cells(digests: Column, width: Column) -> Column:
    return _merge_entries(_cell_entries(digests, 1, width))


def _subtract(left: Column, right: Column) -> Column:
    return _merge_entries(
        concat(
            left, transform(right, lambda cell: cell.withField("count", -cell["count"]))
        )
    )


def _merge_entries(entries: Column) -> Column:
    """Aggregate entries by cell index (`place`), dropping cells whose count, digest and checksum are all zero."""

    def add_cells(cell: Column, other: Column) -> Column:
        digest, checksum = (
            cell[name].bitwiseXOR(other[name]) for name in ("digest", "checksum")
        )
        return _cell(cell["place"], cell["count"] + other["count"], digest, checksum)

    def merge_sorted(sorted_entries: Column) -> Column:
        def merge_groups(starts: Column) -> Column:
            def merge_group(start: Column, group_index: Column) -> Column:
                remaining = array_range(
                    start + 1,
                    coalesce(get(starts, group_index + 1), size(sorted_entries)),
                )
                return aggregate(
                    remaining,
                    sorted_entries[start],
                    lambda acc, i: add_cells(acc, sorted_entries[i]),
                )

            return transform(starts, merge_group)

        def is_group_start(i: Column) -> Column:
            return ~sorted_entries[i]["place"].eqNullSafe(
                get(sorted_entries, i - 1)["place"]
            )

        return let(
            F.filter(array_range(0, size(sorted_entries)), is_group_start), merge_groups
        )

    cells = let(sort_array(entries), merge_sorted)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )


def _initial_peeling_state(cells: Column, width: Column) -> Column:
    """Return the initial peeling state, with all cells remaining and no digests decoded."""
    empty = array().cast("array<bigint>")
    is_active = (size(cells) > 0).alias("moving")
    return struct(
        cells.alias("cells"),
        empty.alias("removed"),
        empty.alias("added"),
        width.alias("width"),
        is_active,
    )


def _peel(cells: Column, width: Column) -> Column:
    """Decode a sketch difference by peeling all pure cells in each pass. Decoding succeeds if no cells remain."""

    def get_pure_digests(state: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["checksum"] == _checksum(cell["digest"])
            )

        return array_distinct(F.filter(state["cells"], is_pure)["digest"])

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(decoded: Column) -> Column:
            entries = concat(
                state["cells"],
                _cell_entries(decoded["removed"], -1, width),
                _cell_entries(decoded["added"], 1, width),
            )
            next_state = struct(
                _merge_entries(entries).alias("cells"),
                *(
                    concat(state[name], decoded[name]).alias(name)
                    for name in ("removed", "added")
                ),
                width.alias("width"),
                lit(True).alias("moving"),
            )
            is_stalled = size(decoded["removed"]) + size(decoded["added"]) == 0
            return when(is_stalled, state.withField("moving", lit(False))).otherwise(
                next_state
            )

        decoded = struct(
            get_pure_digests(state, 1).alias("removed"),
            get_pure_digests(state, -1).alias("added"),
        )
        return when(state["moving"], let(decoded, remove_digests)).otherwise(state)

    initial_state = let(
        cells, lambda bound_cells: _initial_peeling_state(bound_cells, width)
    )
    return aggregate(sequence(lit(1), lit(_PEELING_PASSES)), initial_state, peel_once)


def _build_report(state: Column, num_old_paragraphs: Column) -> Column:
    jaccard = try_divide(
        num_old_paragraphs - size(state["removed"]),
        num_old_paragraphs + size(state["added"]),
    )
    report = struct(
        sort_array(state["removed"]).alias("removed"),
        sort_array(state["added"]).alias("added"),
        state["width"].alias("width"),
        coalesce(jaccard, lit(1.0)).alias("likeness"),
    )
    return when(size(state["cells"]) == 0, report).otherwise(
        raise_error("no width recovers the difference")
    )
