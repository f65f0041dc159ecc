"""Data quality checks for the member table, and filters for members that can be scored."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import policy
from holdfast.functions.members import visit_band
from holdfast.functions.numeric import finite_or_null, is_finite
from holdfast.schemas import DOUBLE, RFM_COLUMNS, MEMBERS_SCHEMA, enforce_schema

# Columns required for scoring and for training, respectively.
SCORING_COLUMNS = (
    "member_no",
    "has_credit_card",
    "visit_frequency",
    *RFM_COLUMNS,
    "avg_transaction_value",
    "member_tier",
)
TRAINING_COLUMNS = (*SCORING_COLUMNS, "churned")


def _is_populated(name: str) -> Column:
    not_null = F.col(name).isNotNull()
    return (
        not_null & is_finite(name)
        if MEMBERS_SCHEMA[name].dataType == DOUBLE
        else not_null
    )


def filter_complete_members(
    members: DataFrame, required_cols: Sequence[str] = TRAINING_COLUMNS
) -> DataFrame:
    """Return members whose required columns are all non-null and finite."""
    return members.filter(reduce(operator.and_, map(_is_populated, required_cols)))


def filter_valid_rfm(members: DataFrame) -> DataFrame:
    """Return members with non-null, finite recency, frequency and monetary values."""
    return filter_complete_members(members, RFM_COLUMNS)


def find_incomplete_members(
    members: DataFrame, required_cols: Sequence[str] = TRAINING_COLUMNS
) -> DataFrame:
    """Return members that ``filter_complete_members`` drops, with missing columns in ``reason``."""
    missing_cols = F.concat_ws(
        ", ", *[F.when(~_is_populated(name), name) for name in required_cols]
    )
    return members.filter(missing_cols != "").withColumn(
        "reason", F.concat(F.lit("missing "), missing_cols)
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns({name: finite_or_null(name) for name in double_cols})


def find_invalid_values(members: DataFrame) -> DataFrame:
    """Return one row per invalid value, with its ``column_name`` and first matching ``problem``."""
    band = F.col("visit_frequency")
    rules = {
        "join_date": {},
        "has_credit_card": {},
        "visit_frequency": {
            "unknown_value": ~band.isin(*policy.VISIT_BANDS),
            "band_mismatch": band != visit_band("frequency_annual"),
        },
        "recency_days": {
            "out_of_range": ~F.col("recency_days").between(1, policy.LOOKBACK_DAYS)
        },
        "frequency_annual": {"out_of_range": F.col("frequency_annual") <= 0},
        "monetary_annual": {"out_of_range": F.col("monetary_annual") <= 0},
        "avg_transaction_value": {"out_of_range": F.col("avg_transaction_value") <= 0},
        "member_tier": {"unknown_value": ~F.col("member_tier").isin(*policy.TIERS)},
        "churned": {},
    }
    problem_cols = [
        F.coalesce(
            F.when(~_is_populated(name), "missing"),
            *[F.when(condition, problem) for problem, condition in checks.items()],
        ).alias(name)
        for name, checks in rules.items()
    ]
    return (
        enforce_schema(members, MEMBERS_SCHEMA, "The member table")
        .select("member_no", *problem_cols)
        .unpivot("member_no", list(rules), "column_name", "problem")
        .filter(F.col("problem").isNotNull())
    )


def fault_counts(invalid_values: DataFrame) -> DataFrame:
    """Count members with invalid values by column and problem."""
    return invalid_values.groupBy("column_name", "problem").agg(
        F.count("*").alias("members")
    )


def reconcile_members(
    members: DataFrame, accounts: DataFrame, labels: DataFrame, as_of: date
) -> DataFrame:
    """Reconcile a member table against account and billing records, one row per ``finding``.

    ``labels`` holds churn labels derived from bills. A null on either side is not a mismatch.
    """

    def nest_columns(df: DataFrame, name: str) -> DataFrame:
        return df.select("member_no", F.struct(*df.columns).alias(name))

    member = F.col("member")
    account = F.col("account")
    billed = F.col("billed")
    checks = {
        "no_account": member.isNotNull() & account.isNull(),
        "left_out": member.isNull() & (account.join_date < as_of) & billed.isNotNull(),
        "join_date_differs": member.join_date != account.join_date,
        "card_differs": member.has_credit_card != account.has_credit_card,
        "label_differs": member.churned != billed.churned,
    }
    findings = F.array_compact(
        F.array([F.when(condition, name) for name, condition in checks.items()])
    )
    return (
        nest_columns(
            members.select("member_no", "join_date", "has_credit_card", "churned"),
            "member",
        )
        .join(nest_columns(accounts, "account"), "member_no", "full")
        .join(nest_columns(labels, "billed"), "member_no", "left")
        .select("member_no", F.explode(findings).alias("finding"))
    )
