from datetime import date, datetime
from decimal import Decimal

from tallymill.operators.profile import profile_columns, profile_datasets
from tallymill.sources.datasets import Dataset, Registry, write_days
from tests.support import assert_rows_equal


def test_profile_uses_native_type_ordering_and_breaks_ties_by_smallest_value(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 900_000)
    rows = [
        (10, "b ", Decimal("0.001"), timestamp, None, ["x"]),
        (9, "", Decimal(0), timestamp.replace(microsecond=1), None, None),
        (10, "É", None, timestamp, None, []),
        (9, None, None, None, None, None),
    ]
    schema = "n long, `a.b` string, m decimal(12,6), t timestamp_ntz, no int, l array<string>"
    timestamp_str = "2024-03-10 02:30:00"
    assert_rows_equal(
        profile_columns(spark.createDataFrame(rows, schema)),
        [
            ("n", 4, 0, 2, "9", "10", "9", 2),
            ("a.b", 4, 1, 3, "", "É", "", 1),
            ("m", 4, 2, 2, "0.000000", "0.001000", "0.000000", 1),
            ("t", 4, 1, 2, timestamp_str, timestamp_str, timestamp_str, 2),
            ("no", 4, 4, 0, None, None, None, 0),
            ("l", 4, 2, None, None, None, None, None),
        ],
    )


def test_profile_uses_stored_columns_and_handles_empty_datasets(spark, tmp_path):
    populated, empty = (
        Dataset(f"{tmp_path}/{name}", "day", "day date") for name in ("full", "empty")
    )
    write_days(
        spark.createDataFrame([(7, date(2024, 1, 2))], "added int, day date"), populated
    )
    profiles_df = profile_datasets(spark, Registry({"full": populated, "empty": empty}))
    expected = [
        ("full", "added", 1, "7"),
        ("full", "day", 1, "2024-01-02"),
        ("empty", "day", 0, None),
    ]
    assert_rows_equal(
        profiles_df.select("dataset", "column_name", "row_count", "top_value"), expected
    )
