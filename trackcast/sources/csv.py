"""Read and write CSV files with a common header using Spark's built-in CSV data source.

For files with differing headers, or when every record must be accounted for, use
:mod:`trackcast.sources.deliveries` instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from trackcast.sources import files

WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"

# Tokens treated as null in input files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "None", "null", "NULL")

# Spark's casts also accept padding, "1d", "Infinity" or "yes", which indicate malformed input.
_SYNTAX = {
    IntegralType: r"\A[+-]?[0-9]++\z",
    FractionalType: r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z",
    BooleanType: r"(?i)\A(true|false)\z",
}

_NON_FINITE = r"(?i)\A[+-]?(nan|inf|infinity)\z"

_CORRUPT = "_corrupt_record"

# Marker file for directories written by this module, where tokens like "NA" are literal strings.
_NULL_FORMAT_MARKER = "_ONLY_EMPTY_FIELDS_ARE_NULL"

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def null_if_missing(
    field: Column, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Return the field value, or null if it matches one of ``missing_tokens``."""
    return when(~field.isin(*missing_tokens), field)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    for base_type, pattern in _SYNTAX.items():
        if isinstance(data_type, base_type):
            return when(text.rlike(pattern), text.try_cast(data_type))
    return text.try_cast(data_type)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory by column name, flagging malformed records with a ``reason``.

    Only columns in both the header and ``schema`` are returned, in schema order. Records with the
    wrong field count are flagged ``WRONG_WIDTH`` and those with a value that fails to parse are
    flagged ``BAD_VALUE``; ``record`` then holds the raw input. Mismatched headers across files
    fail the read, so values never end up in the wrong column.
    """
    header = list(
        spark.read.csv(path, multiLine=True, **{**_DIALECT, "header": False}).first()
    )
    raw_schema = StructType(
        [StructField(name or "", StringType()) for name in [*header, _CORRUPT]]
    )
    raw = spark.read.option("columnPruning", False).csv(
        path,
        raw_schema,
        multiLine=_may_have_multiline_records(spark, path),
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT,
        **_DIALECT,
    )
    missing_tokens = (
        [""] if files.exists(spark, f"{path}/{_NULL_FORMAT_MARKER}") else MISSING_TOKENS
    )
    parsed_cols, has_bad_value = [], lit(False)
    for field in schema:
        if field.name in header:
            text = null_if_missing(raw[field.name], missing_tokens)
            if isinstance(field.dataType, FractionalType):
                text = when(~text.rlike(_NON_FINITE), text)
            parsed_cols.append(parse_field(text, field.dataType).alias(field.name))
            has_bad_value |= text.isNotNull() & parsed_cols[-1].isNull()

    reason = when(col(_CORRUPT).isNotNull(), WRONG_WIDTH).when(has_bad_value, BAD_VALUE)
    raw_json = to_json(struct(*[raw[name] for name in schema.names if name in header]))
    record = coalesce(_CORRUPT, when(col("reason").isNotNull(), raw_json))
    return raw.withColumn("reason", reason).select(
        *parsed_cols, "reason", record.alias("record")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers to a new directory. Nulls and empty strings become empty fields."""
    df.write.csv(path, emptyValue="", lineSep="\n", **_DIALECT)
    files.write_bytes(df.sparkSession, f"{path}/{_NULL_FORMAT_MARKER}", b"")


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output, failing on malformed records. Only empty fields are null."""
    reader = spark.read.schema(schema)
    return reader.csv(
        path,
        multiLine=True,
        lineSep="\n",
        enforceSchema=False,
        mode="FAILFAST",
        **_DIALECT,
    )


def _may_have_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any record may span lines. If none does, Spark can split the input files."""
    quoted_lines = spark.read.text(path).filter(col("value").contains('"'))
    field_re = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
    return not quoted_lines.filter(
        ~col("value").rlike(rf"\A{field_re}(?:,{field_re})*+\z")
    ).isEmpty()
