"""Validation and parsing of raw member export lines, with reasons for rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.members import member_no_of
from holdfast.schemas import (
    BIGINT,
    DATE,
    MEMBER_EXPORT_SCHEMA,
    MEMBERS_SCHEMA,
    STRING,
    build_schema,
)

ACCEPTED_LINES_SCHEMA = build_schema(
    build_schema(line_id=BIGINT, file_name=STRING, export_date=DATE), MEMBERS_SCHEMA
)
REJECTED_LINES_SCHEMA = build_schema(
    line_id=BIGINT, file_name=STRING, reason=STRING, line_text=STRING
)
STATUSES = ("accepted", "skipped", "rejected")

_FLAG_PATTERN = "[01]"
_COUNT_PATTERN = "[0-9]{1,9}"
_MONEY_PATTERN = r"-?[0-9]{1,15}(?:\.[0-9]+)?"
# Validation regex per field, in file order. Matching is case-sensitive and values are not trimmed.
_FIELD_RULES = {
    "member_id": "M[0-9]{6,18}",
    "join_date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "has_credit_card": _FLAG_PATTERN,
    "visit_frequency": "|".join(policy.VISIT_BANDS),
    "recency_days": _COUNT_PATTERN,
    "frequency_annual": _COUNT_PATTERN,
    "monetary_annual": _MONEY_PATTERN,
    "avg_transaction_value": _MONEY_PATTERN,
    "member_tier": "|".join(policy.TIERS),
    "churned": _FLAG_PATTERN,
}
_FIELD_PATTERNS = {
    name: f'(?:{rule}|"(?:{rule})")' for name, rule in _FIELD_RULES.items()
}
# Matches any single field; commas after an unclosed quote are not delimiters. Possessive
# quantifiers keep matching linear and avoid a stack overflow on long lines.
_ANY_FIELD_PATTERN = r'(?:[^,"]++|"[^"]*+"?+)*+'
# One leading byte order mark and one trailing carriage return per line are ignored.
_BOM = r"\uFEFF"
_CARRIAGE_RETURN = r"\r"
_VALID_LINE_PATTERN = f"{_BOM}?{','.join(_FIELD_PATTERNS.values())}{_CARRIAGE_RETURN}?"
_HEADER_OR_BLANK_PATTERN = f"{_BOM}?(?:member_id,(?s:.*)|{_CARRIAGE_RETURN}?)"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _has_valid_date() -> Column:
    """Check that the second field is a valid calendar date. Its format is validated separately."""
    date_field = F.split_part("line_text", F.lit(","), F.lit(2))
    return F.btrim(date_field, F.lit('"')).try_cast("date").isNotNull()


def _get_field(name: str) -> Column:
    return F.get("fields", MEMBER_EXPORT_SCHEMA.names.index(name))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column: accepted, skipped (header or blank line) or rejected.

    Never fails on malformed input, and supports streaming DataFrames.
    """
    line = F.col("line_text")
    status = (
        F.when(
            _matches_fully(line, _VALID_LINE_PATTERN) & _has_valid_date(), "accepted"
        )
        .when(_matches_fully(line, _HEADER_OR_BLANK_PATTERN), "skipped")
        .otherwise("rejected")
    )
    return lines.withColumn("status", status)


def parse_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Parse the accepted lines into typed member rows."""
    cleaned_line = F.regexp_replace("line_text", f'["{_BOM}{_CARRIAGE_RETURN}]', "")
    typed_columns = {
        field.name: _get_field(field.name).try_cast(field.dataType)
        for field in MEMBER_EXPORT_SCHEMA
    }
    return (
        validated_lines.filter(F.col("status") == "accepted")
        .withColumn("fields", F.split(cleaned_line, ","))
        .withColumns(typed_columns)
        .withColumn("member_no", member_no_of("member_id"))
        .select(*ACCEPTED_LINES_SCHEMA.names)
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return rejected lines verbatim with a ``reason``: ``field_count`` or the first invalid field.

    Valid fields never contain commas, so a plain split is correct up to the first invalid field.
    """
    has_all_fields = _matches_fully(
        F.col("text"), ",".join([_ANY_FIELD_PATTERN] * len(MEMBER_EXPORT_SCHEMA))
    )
    field_checks = {
        name: _matches_fully(_get_field(name), pattern)
        for name, pattern in _FIELD_PATTERNS.items()
    }
    field_checks["join_date"] &= _has_valid_date()
    reason = F.coalesce(
        F.when(~has_all_fields, "field_count"),
        *[F.when(~is_valid, name) for name, is_valid in field_checks.items()],
    )
    return (
        validated_lines.filter(F.col("status") == "rejected")
        .withColumn(
            "text", F.regexp_replace("line_text", rf"\A{_BOM}|{_CARRIAGE_RETURN}\z", "")
        )
        .withColumn("fields", F.split("text", ",", len(MEMBER_EXPORT_SCHEMA) + 1))
        .withColumn("reason", reason)
        .select(*REJECTED_LINES_SCHEMA.names)
    )


def line_counts(validated_lines: DataFrame, *by: str) -> DataFrame:
    """Count the total, accepted, skipped and rejected lines per group."""
    return validated_lines.groupBy(*by).agg(
        F.count("*").alias("line_count"),
        *[F.count_if(F.col("status") == status).alias(status) for status in STATUSES],
    )
