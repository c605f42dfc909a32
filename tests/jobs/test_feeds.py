import pytest

from tallymill.jobs.feeds import purchases
from tests.support import assert_rows_equal, write_tree

PURCHASES = [
    "purchase_id,member_id,country,product,quantity,amount,gift,purchased_on,memo",
    '1,7,US,"card, gift",1,2.50,FALSE,2024-01-31, a|b ',
    "2,8,US,app,n/a,-1.00,true,,",
    "3,7",
]
MEMBERS = [
    "member_id,member_name,country,tier,joined_on,postcode",
    '7,"A \\"B\\"",US,gold ,2020-01-01,007',
]


@pytest.fixture
def base(tmp_path):
    return write_tree(
        tmp_path,
        {
            "in/purchases/a.csv": "\n".join(PURCHASES),
            "in/members/a.csv": "\n".join(MEMBERS),
        },
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("sales_per_tier", [("gold ", "card, gift", 1)]),
        ("monthly_revenue", [("US", "2024-01", 1, 1, 2.5)]),
        (
            "purchase_extract",
            [(7, 1, 2.5, " a|b ", 'A "B"', "gold "), (8, 2, -1.0, None, None, None)],
        ),
    ],
)
def test_configured_jobs(spark, base, name, expected):
    assert_rows_equal(purchases.run_configured_job(spark, name, base), expected)


def test_profile_counts_non_null_values(spark, base):
    profile_df = purchases.profile_feeds(spark, {"p": f"{base}/in/purchases"}).filter(
        "position IN (1, 5, 8)"
    )
    expected = [
        ("purchase_id", "int", 3, 3),
        ("quantity", "string", 3, 2),
        ("purchased_on", "date", 3, 1),
    ]
    assert_rows_equal(profile_df.drop("feed", "position"), expected)


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    records = [("a.csv", line_no, PURCHASES[line_no - 1]) for line_no in (2, 3, 4)]
    lines_df = spark.createDataFrame(records, "path string, line_no int, line string")
    purchases.load_purchases(lines_df, str(tmp_path / "t"))
    loaded_df = spark.read.parquet(str(tmp_path / "t/outcome=loaded"))
    assert_rows_equal(loaded_df.select("line_no", "product"), [(2, "card, gift")])
    quarantined_df = spark.read.parquet(str(tmp_path / "t/outcome=set_aside")).select(
        "path", "line_no", "line", "status"
    )
    assert_rows_equal(
        quarantined_df,
        [("a.csv", 3, PURCHASES[2], "bad_value"), ("a.csv", 4, "3,7", "field_count")],
    )
