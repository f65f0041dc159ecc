"""Schemas for the input tables and the intermediate tables passed between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from holdfast.errors import SchemaError

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING = StringType()


def build_schema(
    *base_schemas: Iterable[StructField], **columns: DataType
) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def enforce_schema(
    df: DataFrame, schema: Iterable[StructField], table_name: str
) -> DataFrame:
    """Select the schema's columns, or raise ``SchemaError`` listing any missing or mistyped."""
    actual_types = dict(df.dtypes)
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is absent"
        )
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"{table_name} does not match its schema: {'; '.join(mismatches)}"
        )
    return df.select(*expected_types)


# The ten columns of a member export, in file order.
MEMBER_EXPORT_SCHEMA = build_schema(
    member_id=STRING,
    join_date=DATE,
    has_credit_card=INT,
    visit_frequency=STRING,
    recency_days=INT,
    frequency_annual=INT,
    monetary_annual=DOUBLE,
    avg_transaction_value=DOUBLE,
    member_tier=STRING,
    churned=INT,
)
MEMBERS_SCHEMA = build_schema(build_schema(member_no=BIGINT), MEMBER_EXPORT_SCHEMA)

# The recency, frequency and monetary (RFM) columns of a member.
RFM_COLUMNS = ("recency_days", "frequency_annual", "monetary_annual")

SCORED_MEMBERS_SCHEMA = build_schema(
    MEMBERS_SCHEMA,
    r=INT,
    f=INT,
    m=INT,
    rfm_score=INT,
    cluster=INT,
    segment=STRING,
    visit_freq_enc=INT,
    rfm_recency_x_freq=INT,
    spend_per_visit=DOUBLE,
    is_high_value=INT,
    churn_probability=DOUBLE,
    churn_predicted=INT,
    is_holdout=INT,
)
PUBLISHED_MEMBERS_SCHEMA = build_schema(
    MEMBERS_SCHEMA,
    run_date=DATE,
    segment=STRING,
    churn_probability=DOUBLE,
    churn_predicted=INT,
)

INPUT_SCHEMAS = {
    "members_raw": MEMBERS_SCHEMA,
    "member_csv_lines": build_schema(
        line_id=BIGINT, file_name=STRING, export_date=DATE, line_text=STRING
    ),
    "member_accounts": build_schema(
        member_no=BIGINT, join_date=DATE, has_credit_card=INT, home_store_no=BIGINT
    ),
    "purchases": build_schema(
        receipt_id=BIGINT,
        member_no=BIGINT,
        store_no=BIGINT,
        bought_at=TIMESTAMP_NTZ,
        amount_cents=BIGINT,
        received_at=TIMESTAMP_NTZ,
    ),
    "renewal_bills": build_schema(
        bill_id=BIGINT, member_no=BIGINT, due_date=DATE, paid_date=DATE
    ),
    "score_log": build_schema(
        score_id=BIGINT,
        member_no=BIGINT,
        run_date=DATE,
        model_version=STRING,
        churn_probability=DOUBLE,
        segment=STRING,
    ),
    "campaign_contacts": build_schema(
        contact_id=BIGINT,
        member_no=BIGINT,
        campaign=STRING,
        sent_at=TIMESTAMP_NTZ,
        is_control=INT,
    ),
    "campaign_costs": build_schema(
        cost_id=BIGINT, campaign=STRING, valid_from=DATE, cost_cents=BIGINT
    ),
    "stores": build_schema(store_no=BIGINT, store_name=STRING, region_name=STRING),
    "starting_centres": build_schema(
        centre_no=BIGINT,
        recency_days=DOUBLE,
        frequency_annual=DOUBLE,
        monetary_annual=DOUBLE,
    ),
}
