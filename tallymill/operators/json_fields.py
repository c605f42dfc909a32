"""Distributed schema inference for JSON objects in a string column, with no limit on the number of fields.

A schema is inferred per value, distinct schemas are flattened to one row per path, and types are merged per path.
No task has to hold more than a single object's fields, even when JSON keys are dynamic.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    min_by,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallymill.operators.joins import join_using
from tallymill.session import create_child_session, ship_package
from tallymill.workspace import checkpoint, work_folder

# Field names from the root to a value. None denotes an array element.
Path = Sequence[str | None]

_OBJECT = "object"
_LIST = "list"
_STRING = "string"
# Maps Spark variant types to field types. Nulls are untyped.
_VARIANT_TYPE_MAP = {
    "OBJECT": _OBJECT,
    "ARRAY": _LIST,
    "BIGINT": "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VOID": None,
}
_SCALAR_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    _STRING: StringType(),
}
_SCHEMA_TOKEN = re.compile(r">|(?:(?:`((?:[^`]|``)*+)`|(\w+)): )?([A-Z]+)")
_CASE_SENSITIVE_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
_FIELD_ROW_SCHEMA = pa.schema({"path": pa.list_(pa.string()), "kind": pa.string()})
_SCHEMA_BATCH_SIZE = 500


def wrap_with_sentinel(text: Column) -> tuple[Column, str]:
    """Wrap strings that start with `{` as `{"<sentinel>": [<text>, {"<sentinel>": true}]}`.

    Returns the wrapped column and the sentinel key. Spark's parsers accept truncated objects and trailing text,
    but the sentinel is the second element only if the input is exactly one complete JSON value. The key is
    random, so the input cannot spoof it.
    """
    sentinel = f"seal_{uuid.uuid4().hex[-15:]}"
    envelope = concat(lit(f'{{"{sentinel}":['), text, lit(f',{{"{sentinel}":true}}]}}'))
    return when(text.rlike(r"\A[ \t\r\n]*\{"), envelope), sentinel


def infer_json_schema(
    df: DataFrame, column: str, only: Iterable[str] | None = None
) -> StructType:
    """Infer the merged schema of all JSON objects in a string column. Other values are ignored.

    Integers map to bigint and other numbers to double. String, mixed-type and all-null fields map to string.
    `only` limits collection to the given dotted paths, so unused fields are never sent to the driver.
    """
    fields = _merge_field_types(df, column)
    path = col("path")
    if only is not None:
        targets = [lit(dotted_path.split(".")) for dotted_path in only]
        prefix_matches = (
            F.slice(path, 1, size(target)) == F.slice(target, 1, size(path))
            for target in targets
        )
        fields = fields.filter(array_contains(array(lit(False), *prefix_matches), True))
    return _build_data_type((), [((), _OBJECT), *fields.collect()])


def json_leaf_types(df: DataFrame, column: str) -> DataFrame:
    """Return the `field_path` and `data_type` of each leaf (non-object) field in the inferred JSON schema."""
    fields = checkpoint(_merge_field_types(df, column))
    path = col("path")

    # Assign each field to the first non-object field on its path. Only array types depend on their descendants.
    leaves = fields.filter(col("kind") != _OBJECT).toDF("leaf", "leaf_kind")
    prefixes = fields.withColumn("depth", explode(sequence(lit(1), size(path))))
    candidates = join_using(
        prefixes.withColumn("leaf", F.slice(path, 1, "depth")),
        leaves,
        "leaf",
        spread_by="path",
    )
    first_leaf = min_by(struct("leaf", "leaf_kind"), "depth").alias("first")
    fields_with_leaf = (
        candidates.groupBy("path", "kind")
        .agg(first_leaf)
        .select("path", "kind", "first.*")
    )
    relevant_fields = fields_with_leaf.filter(
        (col("leaf_kind") == _LIST) | (size("leaf") == size(path))
    )
    fields_by_leaf = relevant_fields.groupBy("leaf").agg(
        collect_list(struct("path", "kind")).alias("parts")
    )
    data_type = arrow_udf(_format_leaf_types, "string")("leaf", "parts")
    return fields_by_leaf.select(
        array_join("leaf", ".").alias("field_path"), data_type.alias("data_type")
    )


def _merge_field_types(df: DataFrame, column: str) -> DataFrame:
    """Return each `path` with the common type (`kind`) of all its values."""
    ship_package(df.sparkSession)
    fields = _distinct_schemas(df, column).mapInArrow(
        _field_rows, "path array<string>, kind string"
    )
    types = sort_array(collect_set("kind"))
    merged_type = (
        when(size(types) == 1, types[0])
        .when(types == lit(["bigint", "double"]), "double")
        .otherwise(_STRING)
    )
    return fields.groupBy("path").agg(merged_type.alias("kind"))


def _distinct_schemas(df: DataFrame, column: str) -> DataFrame:
    """Materialize the distinct schemas of the valid JSON objects, inferred in a case-sensitive session."""
    spark = df.sparkSession
    view = f"json_{uuid.uuid4().hex}"
    envelope, sentinel = wrap_with_sentinel(col(column))
    df.select(envelope.alias("text")).createGlobalTempView(view)
    try:
        json_df = create_child_session(spark, _CASE_SENSITIVE_SETTINGS).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)

    is_complete = try_variant_get("envelope", f"$.{sentinel}[1].{sentinel}", "boolean")
    schema = when(
        is_complete,
        schema_of_variant(try_variant_get("envelope", f"$.{sentinel}[0]", "variant")),
    )
    schemas = (
        json_df.select(try_parse_json("text").alias("envelope"))
        .select(schema.alias("shape"))
        .distinct()
    )
    schemas.write.parquet(output_dir := work_folder(spark, "json-shapes"))
    return spark.read.schema(schemas.schema).parquet(output_dir)


def _field_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _SCHEMA_BATCH_SIZE):
            schemas = (
                batch["shape"].slice(offset, _SCHEMA_BATCH_SIZE).drop_null().to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [field for schema in schemas for field in _parse_schema_fields(schema)],
                _FIELD_ROW_SCHEMA,
            )


def _parse_schema_fields(schema: str) -> Iterator[dict]:
    """Yield the path and type of each field in a variant schema such as `OBJECT<tags: ARRAY<STRING>>`."""
    path_stack: list[Path] = []
    for token in _SCHEMA_TOKEN.finditer(schema):
        quoted_name, unquoted_name, type_name = token.groups()
        if not type_name:
            path_stack.pop()
        elif not path_stack:
            path_stack.append([])
        else:
            path = [
                *path_stack[-1],
                (
                    unquoted_name
                    if quoted_name is None
                    else quoted_name.replace("``", "`")
                ),
            ]
            field_type = _VARIANT_TYPE_MAP.get(type_name, _STRING)
            yield {"path": path, "kind": field_type}
            if field_type in (_OBJECT, _LIST):
                path_stack.append(path)


def _format_leaf_types(leaves: pa.Array, parts: pa.Array) -> pa.Array:
    rows = zip(leaves.to_pylist(), parts.to_pylist())
    return pa.array(
        [
            _build_data_type(leaf, map(dict.values, fields)).simpleString()
            for leaf, fields in rows
        ],
        pa.string(),
    )


def _build_data_type(root: Path, fields: Iterable[tuple[Path, str]]) -> DataType:
    """Build the Spark data type for `root` from its field type and those of its descendants."""
    types = {tuple(path): field_type for path, field_type in fields}
    children = defaultdict(list)
    for *parent, name in filter(None, types):
        if name is not None:
            children[tuple(parent)].append(name)

    def build(path: tuple) -> DataType:
        if types[path] == _OBJECT:
            return StructType(
                [
                    StructField(name, build((*path, name)))
                    for name in sorted(children[path])
                ]
            )
        return (
            ArrayType(build((*path, None)))
            if types[path] == _LIST
            else _SCALAR_TYPES[types[path]]
        )

    return build(tuple(root))
