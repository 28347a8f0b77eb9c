"""Readers for input tables, given by path, by catalog name, or as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskline import schemas
from riskline.sources.files import is_path

INPUT_TABLES = {
    "payment_messages": schemas.MESSAGE_SCHEMA,
    "raw_payments": schemas.LANDED_PAYMENT_SCHEMA,
    "scored_transactions": schemas.SCORED_PAYMENT_SCHEMA,
    "archived_transactions": schemas.SCORED_PAYMENT_SCHEMA,
    "fraud_alerts": schemas.SCORED_PAYMENT_SCHEMA,
    "user_daily_profiles": schemas.PROFILE_SCHEMA,
    "fraud_labels": schemas.LABEL_SCHEMA,
    "rule_weights": schemas.RULE_WEIGHT_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` using its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_location(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a Parquet path if `location` contains a slash, else from a catalog table."""
    df = (
        spark.read.schema(schema).parquet(location)
        if is_path(location)
        else spark.table(location)
    )
    return df.select(*schema.names)
