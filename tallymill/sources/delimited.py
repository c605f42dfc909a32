"""Load delimited files with headers using an inferred or explicit schema, and export them losslessly."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_and,
    col,
    from_csv,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallymill.functions.columns import named
from tallymill.functions.dates import parse_iso_date

Paths = str | Sequence[str]

# The two ways to escape a quote inside a quoted field: Spark's \" and the "" of RFC 4180.
BACKSLASH = "\\"
DOUBLED_QUOTE = '"'

OK = "ok"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

# Candidate types for schema inference, in order of preference, each keyed by its compatibility bit flag.
_INT, _LONG, _DOUBLE, _DATE, _BOOLEAN = (1 << bit for bit in range(5))
_INFERRED_TYPES = {
    _INT: IntegerType(),
    _LONG: LongType(),
    _DOUBLE: DoubleType(),
    _DATE: DateType(),
    _BOOLEAN: BooleanType(),
}
_QUOTE_ONLY_ESCAPE_OPTIONS = {"charToEscapeQuoteEscaping": "\0"}
_EXPORT_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def load_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str | None = None,
    sep: str = ",",
    escape: str = BACKSLASH,
    multiline: bool = False,
    doubled_backslashes: bool = False,
) -> DataFrame:
    """Load CSV files into one DataFrame. Empty or missing fields are null, and extra fields are dropped.

    Without a `schema`, one extra scan infers each column as the first of int, bigint, double, date and boolean that
    fits all its values, or else string. `multiline` allows line breaks in fields but makes files unsplittable.
    A backslash escapes only a quote; set `doubled_backslashes` if quoted backslashes are escaped, as Spark writes them.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    options = {"header": True, "sep": sep, "escape": escape, "multiLine": multiline}
    if not doubled_backslashes:
        options |= _QUOTE_ONLY_ESCAPE_OPTIONS
    schema = schema or infer_types(spark.read.csv(paths, **options))
    return spark.read.csv(paths, schema, **options)


def load_csv_inputs(
    spark: SparkSession, inputs: Mapping[str, Paths]
) -> dict[str, DataFrame]:
    """Load each named CSV input into its own DataFrame."""
    return {name: load_csv(spark, paths) for name, paths in inputs.items()}


def infer_types(raw_df: DataFrame) -> StructType:
    """Infer a schema by choosing, for each string column, the first type compatible with all its values.

    Spark's built-in inference would also parse ` 7`, `1d` or `2024-1` as numbers and dates, altering the text.
    Values are exploded to one per row, which keeps the generated code small regardless of the column count.
    """
    values_df = raw_df.select(
        posexplode(array(*map(named, raw_df.columns))).alias("index", "value")
    )
    masks_df = values_df.dropna().select(
        "index", _compatible_type_mask(col("value")).alias("types")
    )
    column_masks = dict(masks_df.groupBy("index").agg(bit_and("types")).collect())

    def resolve_type(index: int) -> DataType:
        return next(
            (
                dtype
                for bit, dtype in _INFERRED_TYPES.items()
                if column_masks.get(index, 0) & bit
            ),
            StringType(),
        )

    return StructType(
        [
            StructField(name, resolve_type(index))
            for index, name in enumerate(raw_df.columns)
        ]
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of a string's compatible types. Regexes run first because a failing `try_cast` is very slow."""
    long_value = text.try_cast("bigint")
    integer_mask = (
        when(long_value.between(-(2**31), 2**31 - 1), _INT | _LONG | _DOUBLE)
        .when(long_value.isNotNull(), _LONG | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    sorts_after_digits = text >= ":"
    return (
        when(
            sorts_after_digits,
            when(text.rlike(_BOOLEAN_PATTERN), _BOOLEAN).otherwise(0),
        )
        .when(text.rlike(_INTEGER_PATTERN), integer_mask)
        .when(text.rlike(_NUMBER_PATTERN), _DOUBLE)
        .when(parse_iso_date(text).isNotNull(), _DATE)
        .otherwise(0)
    )


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null where a cast would need trimming, rounding or lenient parsing."""
    match data_type:
        case DateType():
            return parse_iso_date(text)
        case BooleanType():
            pattern = _BOOLEAN_PATTERN
        case IntegralType():
            pattern = _INTEGER_PATTERN
        case DecimalType(scale=scale):
            pattern = rf"\A[+-]?[0-9]*+(?:\.[0-9]{{0,{scale}}}0*+)?\z"
        case FractionalType():
            pattern = _NUMBER_PATTERN
        case _:
            return text.try_cast(data_type)
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_records(
    df: DataFrame, column: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Parse a column of CSV records against a schema, adding `status` and one column per field.

    The status is `field_count` for too few or too many fields, `bad_value` if a field cannot be parsed as its type,
    and otherwise `ok`. The parsed columns are null unless the status is `ok`.
    """
    string_schema = ", ".join(
        [*(f"f{i} string" for i in range(len(schema))), "misfit string"]
    )
    raw_record = from_csv(
        column,
        string_schema,
        {
            "sep": sep,
            "columnNameOfCorruptRecord": "misfit",
            **_QUOTE_ONLY_ESCAPE_OPTIONS,
        },
    )
    raw_fields = [col("_texts")[f"f{i}"] for i in range(len(schema))]
    typed_record = struct(
        *(
            parse_strict(text, field.dataType).alias(field.name)
            for text, field in zip(raw_fields, schema)
        )
    )
    parse_failures = [
        text.isNotNull() & col("_values")[name].isNull()
        for text, name in zip(raw_fields, schema.names)
    ]
    status = (
        when(col("_texts.misfit").isNotNull(), FIELD_COUNT)
        .when(array_contains(array(*parse_failures), True), BAD_VALUE)
        .otherwise(OK)
    )
    parsed_df = (
        df.withColumn("_texts", raw_record)
        .withColumn("_values", typed_record)
        .withColumn("status", status)
    )
    fields = (
        when(col("status") == OK, col("_values")[name]).alias(name)
        for name in schema.names
    )
    return parsed_df.select(*map(named, df.columns), "status", *fields)


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    escape: str = DOUBLED_QUOTE,
    single_file: bool = False,
) -> None:
    """Export a DataFrame to a new directory of UTF-8 CSV files, each with a header. Fails if the path exists.

    Null is written as an empty field and an empty string as `""`. With a single column, both are written as `""` and
    read back as null, because blank lines are skipped. Sort order is preserved across files, in file name order.
    `single_file` computes the rows in parallel but writes them in one task, and is meant for small results.
    """
    if single_file:
        indexed_df = df.withColumn("_place", monotonically_increasing_id())
        df = indexed_df.repartition(1).sortWithinPartitions("_place").drop("_place")
    writer = df.write.options(**_EXPORT_OPTIONS)
    writer.csv(
        path,
        mode="errorifexists",
        sep=sep,
        escape=escape,
        nullValue="" if len(df.columns) > 1 else '""',
    )


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    escape: str = DOUBLED_QUOTE,
) -> DataFrame:
    """Read the output of `write_csv`. A unique null marker prevents empty strings from being read as null."""
    null_marker = uuid.uuid4().hex if len(schema) > 1 else ""
    reader = spark.read.options(
        **_EXPORT_OPTIONS, multiLine=True, nullValue=null_marker, mode="FAILFAST"
    )
    return reader.csv(
        path,
        schema,
        sep,
        escape=escape,
        charToEscapeQuoteEscaping=escape,
        maxColumns=len(schema) + 1,
    )
