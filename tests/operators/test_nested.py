import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from tallymill.operators import nested
from tallymill.operators.json_fields import infer_json_schema, json_leaf_types
from tests.support import assert_rows_equal, get_query_plan

# Synthetic inputs that are not valid JSON objects, though most resemble one.
MALFORMED_JSON = [
    *('{"a":1,"z":{"c":', '{"a":1,"z":{"c":1}', '{"a":1', '{"a":"'),
    *('{"a":1} x', '{"a":1}}', '{"a":1},{"z":1}', '{"a":1},"z":1', '{"a":1}]'),
    *(
        '{"a":1}],"x":[0',
        '{"a":1}],"values":[7',
        '{"a":1}],"closed":true}',
        '{"a":1},{"seal":true}]}',
    ),
    *("{'a':1}", '[{"a":1}]', '{"a":1,"z":NaN}', "", "7", None),
]


def make_array_df(spark, *arrays):
    return spark.createDataFrame(list(enumerate(arrays)), "id int, items array<string>")


def collect_leaf_types(spark, *json_strings):
    df = spark.createDataFrame([(text,) for text in json_strings], "j string")
    return dict(json_leaf_types(df, "j").collect())


def test_explode_outer_keeps_rows_with_empty_arrays_and_maps(spark):
    exploded_df = nested.explode_outer(
        make_array_df(spark, ["a", None, "a"], [], None), "items", ["id"], "item"
    )
    assert_rows_equal(
        exploded_df, [(0, "a"), (0, None), (0, "a"), (1, None), (2, None)]
    )
    maps_df = spark.createDataFrame(
        [(0, {"k": 1}), (1, {})], "id int, m map<string, int>"
    )
    assert_rows_equal(
        nested.explode_outer(maps_df, "m", ["id"]), [(0, "k", 1), (1, None, None)]
    )


def test_merges_field_types_across_all_objects(spark):
    assert collect_leaf_types(
        spark,
        '{"int":1,"number":1,"mixed":1,"flag":true,"nothing":null,"shape":{"a":1},"list":[1],"empty":{},"none":[]}',
        ' {"int":null,"number":1.0,"mixed":"a","shape":3,"list":[2.5,null],"deep":{"er":{"x":false}}}\n',
        '{"deep":null,"Int":"other","rows":[{"a":1},{"b":[["x"]]}],"with space":1e3}',
    ) == {
        "int": "bigint",
        "Int": "string",
        "number": "double",
        "mixed": "string",
        "flag": "boolean",
        "nothing": "string",
        "shape": "string",
        "list": "array<double>",
        "none": "array<string>",
        "deep.er.x": "boolean",
        "rows": "array<struct<a:bigint,b:array<array<string>>>>",
        "with space": "double",
    }


def test_preserves_field_names_verbatim(spark):
    json_strings = [
        '{"item":1}',
        '{"Item":"a"}',
        '{"OBJECT<`":true}',
        '{"twice":1,"twice":2}',
        '{"":1.5}',
        '{"from":1}',
    ]
    expected_types = {
        "item": "bigint",
        "Item": "string",
        "OBJECT<`": "boolean",
        "twice": "bigint",
        "": "double",
    }
    assert collect_leaf_types(spark, *json_strings) == {
        **expected_types,
        "from": "bigint",
    }


names = st.sampled_from(["a", "A", "b", "c", "d", "é"])
numbers = st.integers(-(2**63), 2**63 - 1) | st.floats(
    allow_nan=False, allow_infinity=False
)
json_values = st.recursive(
    st.none() | st.booleans() | numbers | st.text(max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(names, children, max_size=3),
    max_leaves=6,
)


def infer_merged_type(values):
    values = [value for value in values if value is not None]
    value_types = frozenset(map(type, values))
    if value_types == {dict}:
        keys = sorted({key for value in values for key in value})
        return (
            "struct<"
            + ",".join(
                f"{key}:{infer_merged_type(value.get(key) for value in values)}"
                for key in keys
            )
            + ">"
        )
    if value_types == {list}:
        return f"array<{infer_merged_type(element for value in values for element in value)}>"
    if value_types and value_types <= {int, float}:
        return "bigint" if value_types == {int} else "double"
    return "boolean" if value_types == {bool} else "string"


@given(
    st.lists(
        st.tuples(json_values, json_values) | st.tuples(numbers, numbers),
        min_size=40,
        max_size=60,
    )
)
def test_type_merging_matches_python_reference(spark, pairs):
    records = [{f"field{i}": value} for i, pair in enumerate(pairs) for value in pair]
    df = spark.createDataFrame(
        [(json.dumps(record),) for record in records], "j string"
    )
    assert infer_json_schema(df, "j").simpleString() == infer_merged_type(records)


def test_schema_inference_ignores_malformed_json(spark):
    assert collect_leaf_types(spark, *MALFORMED_JSON, '{"ok":1}') == {"ok": "bigint"}
    assert collect_leaf_types(spark, *MALFORMED_JSON) == {}


def test_schema_inference_finds_rare_field(spark):
    common_records = [f'{{"n":{n}}}' for n in range(5000)]
    assert collect_leaf_types(spark, *common_records, '{"rare":{"x":1}}') == {
        "n": "bigint",
        "rare.x": "bigint",
    }


def test_inferred_schema_is_pruned_to_requested_paths(spark):
    df = spark.createDataFrame(
        [('{"a":{"b":[{"c":1}],"z":1},"m":{"x":1},"other":1}',), ('{"m":2}',)],
        "j string",
    )
    schema = infer_json_schema(df, "j", only=["a.b", "m.x", "absent"])
    assert (
        schema.simpleString() == "struct<a:struct<b:array<struct<c:bigint>>>,m:string>"
    )


def test_malformed_elements_produce_rows_with_null_values(spark):
    keep_columns = ["id"]
    parsed_df = nested.json_array_to_struct(
        make_array_df(spark, ['{"a":2}', *MALFORMED_JSON], [], None),
        "items",
        keep_columns,
    )
    assert keep_columns == ["id"] and parsed_df.columns == ["id", "items_parsed"]
    assert_rows_equal(
        parsed_df.select("id", "items_parsed.a"),
        [(0, 2)] + [(0, None)] * len(MALFORMED_JSON),
    )


def test_explicit_schema_avoids_python_udf(spark):
    parsed_df = nested.json_array_to_struct(
        make_array_df(spark, ['{"a":"\\u00e9","b":1}']),
        "items",
        [],
        "value",
        "a string",
    )
    assert parsed_df.collect() == [Row(value=Row(a="é"))]
    assert "EvalPython" not in get_query_plan(parsed_df)


def test_optional_fields_are_case_sensitive_and_null_when_missing(spark):
    df = make_array_df(
        spark, ['{"a":1,"A":2,"m":{"x":3},"tags":null}'], ['{"m":"text"}']
    )
    parsed_df = nested.json_array_to_struct(df, "items", ["id"], "p")
    field_specs = [
        ("a", "int"),
        ("A", "int"),
        ("m.x", "int"),
        ("M", "int"),
        ("a.b", "int"),
        ("tags", "array<string>"),
    ]
    fields_df = parsed_df.select(
        *(nested.optional_field(parsed_df, "p", *spec) for spec in field_specs)
    )
    assert_rows_equal(fields_df, [(1, 2, 3, None, None, None), (None,) * 6])


def test_parses_column_with_no_valid_json_objects(spark):
    parsed_df = nested.json_array_to_struct(
        make_array_df(spark, ["oops"]), "items", ["id"], "p"
    )
    assert_rows_equal(
        parsed_df.select("id", nested.optional_field(parsed_df, "p", "a", "string")),
        [(0, None)],
    )
