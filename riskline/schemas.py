"""Schema definitions for every table that the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAYMENT_SCHEMA = schema(
    transaction_id=TEXT,
    event_time=TIMESTAMP,
    user_id=TEXT,
    device_id=TEXT,
    country=TEXT,
    merchant_id=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    payment_status=TEXT,
    is_international=BOOLEAN,
)
LANDED_PAYMENT_SCHEMA = schema(
    schema(ingest_id=LONG), PAYMENT_SCHEMA, ingested_at=TIMESTAMP
)
SCORED_PAYMENT_SCHEMA = schema(
    PAYMENT_SCHEMA, risk_score=LONG, risk_band=TEXT, risk_reasons=TEXT
)
MESSAGE_SCHEMA = schema(
    message_id=LONG,
    topic_partition=LONG,
    log_offset=LONG,
    received_at=TIMESTAMP,
    payload=BinaryType(),
)
DAILY_METRICS_SCHEMA = schema(
    profile_date=DATE,
    user_id=TEXT,
    total_transactions=LONG,
    total_amount=DOUBLE,
    avg_amount=DOUBLE,
    max_risk_score=LONG,
    fraud_alert_count=LONG,
    countries_used=TEXT,
)
PROFILE_SCHEMA = schema(DAILY_METRICS_SCHEMA, created_at=TIMESTAMP)
LABEL_SCHEMA = schema(
    label_id=LONG,
    transaction_id=TEXT,
    labeled_at=TIMESTAMP,
    is_fraud=BOOLEAN,
    label_source=TEXT,
)
RULE_WEIGHT_SCHEMA = schema(rule_set=TEXT, reason_code=TEXT, weight=DecimalType(5, 1))

PAYMENT_FIELDS = tuple(PAYMENT_SCHEMA.names)
SCORED_FIELDS = tuple(SCORED_PAYMENT_SCHEMA.names)
REQUIRED_FIELDS = ("transaction_id", "user_id", "event_time")
