"""Readers and writers for CSV directories with headers, preserving values on a round trip.

The files follow RFC 4180: quotes are doubled, null is an empty field and the empty string is
``""``. Leading and trailing whitespace is preserved.
"""

import logging
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.errors import SchemaError
from holdfast.functions.members import member_no_of
from holdfast.operators.ranking import with_rank
from holdfast.schemas import MEMBERS_SCHEMA, SCORED_MEMBERS_SCHEMA, STRING, build_schema
from holdfast.sources import files

logger = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so limit each file to a size that a single task
# can read.
_MAX_ROWS_PER_FILE = 1_000_000
_MAX_LOGGED_LINES = 50


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame of any size as part files in parallel, overwriting previous output."""
    files.require_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option(
        "maxRecordsPerFile", _MAX_ROWS_PER_FILE
    )
    writer.options(**_CSV_OPTIONS).csv(path)
    logger.info("Wrote %s", path)


def _scan(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool
) -> DataFrame:
    # Use a nullValue that appears in no file, so only unquoted empty fields are read as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, multiLine=line_breaks, mode="FAILFAST", enforceSchema=False)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    optional: Collection[str] = (),
    made_by: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read the schema's columns, matched to the header by name; a malformed row fails the read.

    ``optional`` columns are omitted if missing from the files. ``made_by`` is the upstream job to
    name in the error if the path does not exist. Quoted values may contain line breaks, so each
    file is read by one task. If none do, disable ``line_breaks`` to let Spark split large files.
    """
    files.require_exists(spark, path, made_by)
    header = [
        name.lower() for name in spark.read.options(**_CSV_OPTIONS).csv(path).columns
    ]
    missing_cols = [
        name for name in schema.names if name not in header and name not in optional
    ]
    if missing_cols:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_cols)}")
    column_types = {field.name: field.dataType for field in schema}
    file_schema = build_schema(
        **{name: column_types.get(name, STRING) for name in header}
    )
    selected_cols = [name for name in schema.names if name in header]
    return _scan(spark, path, file_schema, line_breaks).select(*selected_cols)


def store_report(
    report: DataFrame, folder: str, name: str, log: bool = False
) -> DataFrame:
    """Write an aggregated report as one sorted file, overwriting previous output, and read it back.

    Rows are sorted by all columns from left to right. A leading ``row_no`` is dropped on write and
    regenerated from the row's position in the file. If ``log`` is set, the first rows are logged.
    """
    path = files.join(folder, name)
    files.require_safe_to_overwrite(report.sparkSession, path)
    sorted_report = (
        report.repartition(1).sortWithinPartitions(*report.columns).drop("row_no")
    )
    sorted_report.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    logger.info("Wrote %s", path)
    stored_report = _scan(
        report.sparkSession, path, sorted_report.schema, line_breaks=True
    )
    if log and logger.isEnabledFor(logging.INFO):
        for row in stored_report.take(_MAX_LOGGED_LINES):
            logger.info("%s: %s", name, row.asDict())
    if "row_no" not in report.columns:
        return stored_report
    return stored_report.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("row_no"), "*"
    )


def _with_member_no(members: DataFrame) -> DataFrame:
    if "member_no" in members.columns:
        return members
    return members.select(member_no_of("member_id").alias("member_no"), "*")


def read_members_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read a member table, deriving ``member_no`` from ``member_id`` for ten-column exports."""
    options = {
        "optional": ["member_no"],
        "made_by": "build_members",
        "line_breaks": line_breaks,
    }
    return _with_member_no(read_csv(spark, path, MEMBERS_SCHEMA, **options))


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read scored members. Segment and churn probability are the only required scoring columns."""
    required_cols = {*MEMBERS_SCHEMA.names, "segment", "churn_probability"} - {
        "member_no"
    }
    optional_cols = set(SCORED_MEMBERS_SCHEMA.names) - required_cols
    scored = read_csv(
        spark,
        path,
        SCORED_MEMBERS_SCHEMA,
        optional=optional_cols,
        made_by="score_members",
    )
    return _with_member_no(scored)


def read_export_lines(
    spark: SparkSession, *paths: str, first_line_id: int = 1
) -> DataFrame:
    """Read member export files or directories as raw lines with the ``member_csv_lines`` schema.

    Lines are numbered in arrival order: by modification time, file name and position in the file.
    The export date is the ``yyyy-MM-dd`` in the file name, falling back to the modification date.
    """
    lines = spark.read.text(list(paths), lineSep="\n").select(
        F.col("value").alias("line_text"),
        F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B")).alias(
            "file_name"
        ),
        "_metadata.file_modification_time",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
    )
    arrival_order = ["file_modification_time", "file_name", "file_block_start", "place"]
    date_in_name = F.regexp_extract("file_name", r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    return with_rank(lines, arrival_order).select(
        (F.col("rank") + (first_line_id - 1)).alias("line_id"),
        "file_name",
        F.coalesce(date_in_name, F.to_date("file_modification_time")).alias(
            "export_date"
        ),
        "line_text",
    )
