"""Operators for arrays, including arrays of JSON strings that require schema inference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, get, lit, struct, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from tallymill.functions.columns import named
from tallymill.operators.json_fields import infer_json_schema, wrap_with_sentinel

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def explode_outer(
    df: DataFrame, column: str, keep_cols: Sequence[str], *aliases: str
) -> DataFrame:
    """Explode an array or map into one row per element. A null or empty collection yields one row of nulls."""
    elements = F.explode_outer(column)
    return df.select(*keep_cols, elements.alias(*aliases) if aliases else elements)


def json_array_to_struct(
    df: DataFrame,
    column: str,
    keep_cols: Sequence[str],
    output_col: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Explode an array of JSON strings into rows containing `keep_cols` and the parsed struct.

    `output_col` defaults to `<column>_parsed` and is null for elements that are not JSON objects.
    If `schema` is omitted, it is inferred from all elements, which requires an extra scan of the column.
    """
    elements = df.select(*keep_cols, explode(column).alias("_json"))
    if schema is None:
        schema = infer_json_schema(elements, "_json")
    value_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    envelope, sentinel = wrap_with_sentinel(col("_json"))
    element_type = StructType([*value_type, StructField(sentinel, BooleanType())])
    envelope_type = StructType().add(sentinel, ArrayType(element_type))
    parsed = elements.withColumn(
        "_json", from_json(envelope, envelope_type, _STRICT_JSON)[sentinel]
    )
    value = get("_json", 0).dropFields(sentinel) if value_type.fields else struct()
    return parsed.withColumn(
        output_col or f"{column}_parsed", when(get("_json", 1)[sentinel], value)
    ).drop("_json")


def optional_field(df: DataFrame, column: str, path: str, data_type: str) -> Column:
    """Extract a dotted path from a struct column with an inferred schema and cast it to `data_type`.

    Field names are case-sensitive. Fields missing from the schema return null, and fields inferred as string
    because of mixed types are parsed as JSON.
    """
    value, current_type = named(column), df.schema[column].dataType
    for segment in path.split("."):
        if isinstance(current_type, StringType):
            value = from_json(value, "map<string, string>")[segment]
        elif isinstance(current_type, StructType) and segment in current_type.names:
            index = current_type.names.index(segment)
            if sum(name.lower() == segment.lower() for name in current_type.names) > 1:
                positional_type = StructType(
                    [
                        StructField(str(i), f.dataType)
                        for i, f in enumerate(current_type)
                    ]
                )
                value, segment = value.cast(positional_type), str(index)
            value, current_type = value[segment], current_type[index].dataType
        else:
            return lit(None).cast(data_type)
    if isinstance(current_type, StringType) and data_type.startswith(
        ("array", "struct", "map")
    ):
        return from_json(value, data_type)
    return value.try_cast(data_type)
