"""Grade-record export: schemas, readers and writers.

The export is read with an explicit schema in every format; types are never
inferred in a job. Text formats use settings that round-trip the table exactly:
microsecond timestamps with offset, RFC 4180 quoting, multi-line quoted fields,
and no whitespace trimming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw export as delivered by the registrar.
RECORD_SCHEMA = StructType(
    [
        StructField("student_id", LongType()),
        StructField("course_id", LongType()),
        StructField("gpa", DoubleType()),
        StructField("grade", StringType()),
        StructField("semester", IntegerType()),
        StructField("recorded_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("remarks", StringType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("student_id", LongType()),
        StructField("gpa", DoubleType()),
        StructField("courses", ArrayType(LongType())),
        StructField("requested_at", TimestampType()),
        StructField("channel", StringType()),
    ]
)

CATALOG_SCHEMA = StructType(
    [
        StructField("course_id", LongType()),
        StructField("course_code", StringType()),
        StructField("title", StringType()),
        StructField("department", StringType()),
        StructField("credits", IntegerType()),
        StructField("level", IntegerType()),
    ]
)

FACTOR_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("features", ArrayType(FloatType())),
    ]
)

# Microsecond precision with a zone offset, so text files keep every instant exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Null marker for reading CSV. The writer leaves nulls as empty unquoted fields
# and writes empty strings as a quoted pair; the parser turns an unquoted empty
# field into this marker and a quoted pair into an empty string, and only the
# marker becomes null. It is a control character that does not occur in text.
CSV_READ_NULL = "\u0000"

# Quoted line breaks keep a CSV file from being split, so a task reads a whole file: files hold no more rows than this.
CSV_FILE_ROWS = 1_000_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read one table. Parquet keeps its own schema unless one is given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**_CSV_OPTIONS).option("nullValue", CSV_READ_NULL).option("enforceSchema", "false")
    elif fmt == "json":
        reader = reader.option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST")
    return reader.load(path)


def read_grade_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw export with the fixed record schema, in Parquet, CSV or JSON Lines.

    JSON fields are matched by name; CSV columns have to stand in the order of the
    schema, and reading fails if the header says otherwise.
    """
    return read_table(spark, path, RECORD_SCHEMA, fmt)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write with a header and the same quoting rules the reader expects.

    Nulls become empty unquoted fields and empty strings become a quoted pair,
    so the two stay distinct when read back.
    """
    opts = dict(_CSV_OPTIONS)
    opts.pop("mode")
    opts.pop("multiLine")
    df.write.mode(mode).options(**opts).option("maxRecordsPerFile", CSV_FILE_ROWS).option("emptyValue", '""').option("nullValue", "").csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; null fields are omitted."""
    df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def rename_id_columns(df: DataFrame, first: str = "sid", second: str = "cid") -> DataFrame:
    """Name the first two columns by position; every other column keeps its name, type and order."""
    cols = df.columns
    mapping = {}
    if len(cols) > 0:
        mapping[cols[0]] = first
    if len(cols) > 1:
        mapping[cols[1]] = second
    return df.withColumnsRenamed(mapping)
