"""Headerless CSV extracts: every comma is a delimiter, quotes are literal, and strings are not trimmed.

Files are read as text and parsed against the declared schema. Spark's CSV reader silently skips blank
lines, accepts non-ASCII digits and doesn't report which field is invalid, so it can't be used to
count or diagnose malformed lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from equipoise.plans.ordered import with_row_number

# The fields of a line, in order.
EXTRACT_SCHEMA = StructType(
    [
        StructField("age_years", LongType()),
        StructField("cost_lvl", StringType()),
        StructField("age", LongType()),
        StructField("comor", StringType()),
        StructField("unused_code", StringType()),
        StructField("prev_use", StringType()),
        StructField("medication_use", StringType()),
        StructField("conco_vax", StringType()),
        StructField("race", StringType()),
        StructField("sex", StringType()),
        StructField("nb_inpat", LongType()),
        StructField("nb_outpt_er", LongType()),
        StructField("index_dt", LongType()),
        StructField("region", StringType()),
        StructField("label_text", StringType()),
    ]
)
USED_FIELDS = tuple(name for name in EXTRACT_SCHEMA.names if name != "unused_code")
LINE_SCHEMA = "line_id bigint, file_name string, line string"

_NUMERIC_FIELDS = tuple(
    field.name for field in EXTRACT_SCHEMA if field.dataType == LongType()
)
# Up to 18 digits always fit in a 64-bit integer.
_OPTIONAL_INTEGER_PATTERN = r"\A(?: *-?[0-9]{1,18} *)?\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_lines(lines_df: DataFrame, required_fields: Sequence[str] = ()) -> DataFrame:
    """Parse the `line` column, adding its typed fields and any validation error.

    `reason` is the first applicable of 'blank', 'field_count', 'bad_number' and 'missing_value' (one of
    `required_fields` is empty), or null for a valid line. `field_no` is the 1-based position of the
    first field with that error. Empty fields become null. Also supports streaming DataFrames.
    """
    fields = F.col("_fields")
    raw_cols = {
        name: F.get(fields, index) for index, name in enumerate(EXTRACT_SCHEMA.names)
    }

    def find_first_invalid_field(
        names: Sequence[str], is_invalid: Callable[[Column], Column]
    ) -> Column:
        numbered_fields = enumerate(EXTRACT_SCHEMA.names, start=1)
        checks = [
            F.when(is_invalid(raw_cols[name]), field_no)
            for field_no, name in numbered_fields
            if name in names
        ]
        first_invalid = F.coalesce(*checks, F.lit(None).cast("int"))
        return F.when(F.size(fields) == len(EXTRACT_SCHEMA), first_invalid)

    error_positions = F.struct(
        find_first_invalid_field(
            _NUMERIC_FIELDS, lambda col: ~col.rlike(_OPTIONAL_INTEGER_PATTERN)
        ).alias("_bad_number"),
        find_first_invalid_field(required_fields, lambda col: col == "").alias(
            "_missing"
        ),
    )
    reason = (
        F.when(F.trim("line") == "", "blank")
        .when(F.size(fields) != len(EXTRACT_SCHEMA), "field_count")
        .when(F.isnotnull("_bad_number"), "bad_number")
        .when(F.isnotnull("_missing"), "missing_value")
    )
    typed_cols = [
        F.nullif(raw_cols[name], F.lit(""))
        .try_cast(EXTRACT_SCHEMA[name].dataType)
        .alias(name)
        for name in USED_FIELDS
    ]
    # Single-element generators stop a pushed-down filter from re-splitting the line for every field.
    split_df = lines_df.withColumn(
        "_fields", F.explode(F.array(F.split("line", ",", -1)))
    )
    return split_df.select("*", F.inline(F.array(error_positions))).select(
        *lines_df.columns,
        reason.alias("reason"),
        F.coalesce("_bad_number", "_missing").alias("field_no"),
        F.size(fields).alias("field_count"),
        *typed_cols,
    )


def scan_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Parse the files in `folder` and return the valid typed rows and the malformed lines with reasons."""
    lines_df = spark.read.text(folder).select(
        "_metadata.file_name", F.col("value").alias("line")
    )
    parsed_df = parse_lines(lines_df)
    return (
        parsed_df.where(F.isnull("reason")).select(*USED_FIELDS),
        parsed_df.where(F.isnotnull("reason")).select(
            "file_name", "line", "reason", "field_no"
        ),
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines in `folder` as `LINE_SCHEMA`, numbered from 1 by file path and position in the file."""
    lines_df = spark.read.text(folder).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    numbered_df = with_row_number(
        lines_df, [], ["file_path", "file_block_start", "read_order"], "line_id"
    )
    return numbered_df.select("line_id", "file_name", "line")


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the `line` column to a new directory of UTF-8 text files."""
    # Readers strip a file's leading byte order mark (BOM), so add another if the data itself starts with one.
    is_first_line = F.monotonically_increasing_id() % (1 << 33) == 0
    bom_prefix = F.when(
        is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines_df.select(F.concat_ws("", bom_prefix, "line")).write.text(folder)
