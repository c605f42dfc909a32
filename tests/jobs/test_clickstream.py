import json
import uuid
from collections import defaultdict
from contextlib import suppress
from datetime import date

import pytest

from tallymill.jobs.clickstream import impressions
from tallymill.jobs.tables import dataset_at
from tallymill.sources.datasets import Dataset, Registry, day_range, write_days
from tallymill.sources.scratch import Scratch
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    write_tables,
    make_input_table,
)

FEB_28, FEB_29, MAR_1 = day_range("2024-02-28", "2024-03-01")
# The truncated impression is synthetic test data.
IMPRESSIONS = [
    '{"franchise":"MossKnightII","pos":1}',
    '{"franchise":"moss"}',
    '{"franchise":null}',
    '{"franchise":"Cut',
    None,
]
EVENTS = [
    {
        "event_id": 1,
        "report_date": FEB_28,
        "event_type": "buy",
        "account_id": 1,
        "storefront_id": 5,
        "impressions": IMPRESSIONS,
    },
    {
        "event_id": 2,
        "report_date": MAR_1,
        "event_type": "download",
        "impressions": IMPRESSIONS[:1],
    },
    {
        "event_id": 3,
        "report_date": MAR_1,
        "event_type": "search",
        "tz_offset_min": 60,
        "search_term": "moss",
    },
]


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    tables = {
        "store_events": EVENTS,
        "storefronts": [{"storefront_id": 5, "market": "North"}],
    }
    datasets = {
        name: dataset_at(str(tmp_path_factory.mktemp("lake") / name), name)
        for name in tables
    }
    for name, rows in tables.items():
        write_days(make_input_table(spark, name, rows), datasets[name])
    return Registry(datasets)


def test_franchise_analysis_overwrites_scratch_table(spark, registry, tmp_path):
    impressions.analyse_franchises(spark, registry, [MAR_1], Scratch(str(tmp_path)))
    assert_rows_equal(
        impressions.analyse_franchises(
            spark, registry, [FEB_28, FEB_29, MAR_1], Scratch(str(tmp_path))
        ),
        [
            ("North", "Moss Knight II", 1, 1, 1),
            ("North", "", 1, 0, 1),
            (None, "Moss Knight II", 1, 1, 0),
        ],
    )


def test_impression_schema_matches_reference_implementation(spark, data_dir):
    def infer_leaf_fields(records, prefix=""):
        values_by_field = defaultdict(list)
        for name, value in (pair for record in records for pair in record.items()):
            values_by_field[name] += [] if value is None else [value]
        for name, values in values_by_field.items():
            is_nested = set(map(type, values)) == {dict}
            yield from (
                infer_leaf_fields(values, f"{prefix}{name}.")
                if is_nested
                else [(prefix + name, infer_type(values))]
            )

    def infer_type(values):
        type_names = "/".join(
            sorted({type(value).__name__ for value in values if value is not None})
        )
        if type_names == "list":
            return f"array<{infer_type([item for value in values for item in value])}>"
        return {
            "int": "bigint",
            "float": "double",
            "float/int": "double",
            "bool": "boolean",
        }.get(type_names, "string")

    parsed = []
    for (raw_json,) in (
        connect_duckdb(data_dir)
        .sql("SELECT unnest(impressions) FROM store_events")
        .fetchall()
    ):
        with suppress(TypeError, ValueError):
            parsed.append(json.loads(raw_json))
    records = [value for value in parsed if isinstance(value, dict)]
    assert_rows_equal(
        impressions.impression_schema(spark, data_dir), infer_leaf_fields(records)
    )


def test_jobs_handle_high_cardinality_keys_and_json_injection(spark, tmp_path):
    # The last two impressions are synthetic injection attempts that try to close the enclosing JSON wrapper.
    payloads = [
        json.dumps({"franchise": "Moss", "pos": 2, "legacy": {f"user{n}": n}})
        for n in range(10_001)
    ]
    payloads += ['{"franchise":"GhostShip","pos":1}],"x":[0', '{"a":1}],"values":[7']
    input_dir = write_tables(
        spark,
        tmp_path,
        store_events=[{"event_id": 1, "impressions": payloads}],
        storefronts=[],
    )
    fields = [
        ("franchise", "string"),
        ("pos", "bigint"),
        *((f"legacy.user{n}", "bigint") for n in range(10_001)),
    ]
    assert_rows_equal(impressions.impression_schema(spark, input_dir), fields)
    counts_df = (
        impressions.flat_impressions(spark, input_dir)
        .groupBy("franchise", "pos")
        .count()
    )
    assert_rows_equal(counts_df, [("Moss", 2, 10_001), (None, None, 2)])
    assert_rows_equal(
        impressions.franchise_names(spark, input_dir), [("Moss", "Moss", 10_001)]
    )
    registry = Registry(
        {
            name: Dataset(f"{input_dir}/{name}.parquet")
            for name in ("store_events", "storefronts")
        }
    )
    exposure_df = impressions.analyse_franchises(
        spark, registry, [], Scratch(f"{input_dir}/scratch")
    )
    assert_rows_equal(exposure_df, [(None, "Moss", 10_001, 0, 0)])
