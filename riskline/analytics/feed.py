"""Audits of the message feed: volume and data quality, data loss, and conflicts hidden by deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_entries,
    max_by,
    min_by,
    octet_length,
    schema_of_variant,
    struct,
    substring_index,
    transform_values,
    try_element_at,
    unix_micros,
    when,
)

from riskline.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    shift_timestamp,
    utc_date,
)
from riskline.functions.payload import parse_json_object
from riskline.operators.dedup import filter_valid_payments
from riskline.operators.messages import (
    WATERMARK_DELAY,
    is_late,
    valid_messages,
    with_event_clock,
)
from riskline.operators.running import with_previous_row
from riskline.operators.skew import skew_aware_join, prefilter_by_keys
from riskline.schemas import (
    DOUBLE,
    PAYMENT_SCHEMA,
    PAYMENT_FIELDS,
    REQUIRED_FIELDS,
    TEXT,
)
from riskline.session import forced_setting
from riskline.sizes import repartition_across_cores
from riskline.sources.scratch import Scratch, reusable

CANDIDATE_DELAY_MINUTES = (1, 5, 10, 30, 60, 180)


def find_late_messages(
    messages: DataFrame, batch_interval: int = HOUR, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Return the valid messages a stream would drop as late at this `batch_interval`, with the watermark in effect."""
    late_messages = _parse_with_event_clock(
        messages, ["message_id", *REQUIRED_FIELDS], batch_interval
    ).filter(is_late(delay=delay))
    return late_messages.select(
        "message_id",
        *REQUIRED_FIELDS,
        "batch_start",
        shift_timestamp("event_clock", -delay).alias("watermark"),
    )


def compute_losses_by_watermark_delay(
    messages: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    batch_interval: int = MINUTE,
) -> DataFrame:
    """For each candidate watermark delay, count the late messages and the payments whose messages are all late.

    All candidates are columns of one aggregation, so the messages are shuffled once.
    """
    late_cols = {minutes: f"late_{minutes}" for minutes in delay_minutes}
    per_payment = (
        _parse_with_event_clock(
            messages, ["transaction_id", "event_time"], batch_interval
        )
        .groupBy("transaction_id")
        .agg(
            count("*").alias("messages"),
            *[
                count_if(is_late(delay=minutes * MINUTE)).alias(name)
                for minutes, name in late_cols.items()
            ],
        )
    )
    loss_structs = [
        expr(
            f"""struct({minutes} AS delay_minutes, coalesce(sum(messages), 0) AS valid_messages,
                coalesce(sum({name}), 0) AS late_messages, count_if({name} = messages) AS lost_payments)"""
        )
        for minutes, name in late_cols.items()
    ]
    return per_payment.agg(array(*loss_structs).alias("outcomes")).select(
        inline("outcomes")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each topic partition.

    Offsets are aggregated into 64-bit bitmaps, and gaps are detected between runs of set bits. Arrival times are
    then looked up only for the messages on either side of a gap.
    """

    def build_bit_positions_sql(mask: str) -> str:
        return f"filter(sequence(0, 63), bit -> getbit({mask}, bit) = 1)"

    run_starts = build_bit_positions_sql("held & ~shiftleft(held, 1)")
    run_ends = build_bit_positions_sql("held & ~shiftrightunsigned(held, 1)")
    offset_runs = reusable(
        messages.groupBy("topic_partition", expr("log_offset & -64 AS block"))
        .agg(expr("bit_or(shiftleft(1L, int(log_offset & 63))) AS held"))
        .selectExpr(
            "topic_partition",
            "block",
            f"inline(arrays_zip({run_starts}, {run_ends})) AS (first, last)",
        )
        .selectExpr("topic_partition", "block + first AS first", "block + last AS last")
    )
    gaps = Scratch(messages.sparkSession).store(
        with_previous_row(offset_runs, ["topic_partition"], ["first"], ["last"])
        .selectExpr("topic_partition", "previous.last AS before", "first AS after")
        .filter("after - before > 1")
    )
    arrival_times = (
        prefilter_by_keys(
            messages,
            gaps.selectExpr("topic_partition", "stack(2, before, after) AS log_offset"),
        )
        .groupBy("topic_partition", "log_offset")
        .agg(
            max_by("received_at", "message_id").alias("last"),
            min_by("received_at", "message_id").alias("first"),
        )
    )
    for side, time_col in (("before", "last"), ("after", "first")):
        boundary_times = arrival_times.selectExpr(
            "topic_partition", f"log_offset AS {side}", f"{time_col} AS received_{side}"
        )
        gaps = gaps.join(boundary_times, ["topic_partition", side])
    return gaps.selectExpr(
        "topic_partition",
        "before + 1 AS first_missing",
        "after - 1 AS last_missing",
        "after - before - 1 AS missing_count",
        "received_before",
        "received_after",
    )


def compute_hourly_load(messages: DataFrame) -> DataFrame:
    """Compute the volume and peak messages per minute, topic-wide and for any one partition, by arrival hour.

    The topic peak is the throughput a stream must sustain; the partition peak is the load on its slowest task.
    """
    per_minute = (
        messages.groupBy(
            period_start("received_at", MINUTE).alias("minute"), "topic_partition"
        )
        .agg(
            count("*").alias("messages"), F.sum(octet_length("payload")).alias("bytes")
        )
        .groupBy("minute")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("bytes"),
            F.max("messages").alias("busiest"),
        )
    )
    agg_exprs = [
        "sum(messages) AS messages",
        "coalesce(sum(bytes), 0) AS payload_bytes",
        "count(1) AS active_minutes",
        "max(messages) AS peak_per_minute",
        "max(busiest) AS partition_peak_per_minute",
    ]
    return per_minute.groupBy(period_start("minute", HOUR).alias("hour_start")).agg(
        *map(expr, agg_exprs)
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level keys of the JSON payloads: their types, frequency and first-seen time."""
    fields = parse_json_object("payload", "map<string, variant>").alias("fields")
    parsed = repartition_across_cores(messages).select("received_at", fields)
    typed_keys = map_entries(
        transform_values("fields", lambda _, value: _infer_json_type(value))
    )
    # Append a null sentinel entry to every object so the same aggregation also counts the objects.
    entries = explode(array_append(array_distinct(typed_keys), None)).alias("entry")
    counts = (
        parsed.filter("fields IS NOT NULL")
        .select("received_at", entries)
        .groupBy(
            col("entry.key").alias("field_name"), col("entry.value").alias("json_type")
        )
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    # Without this setting, a duplicate key in a nested value would make the whole object fail to parse.
    with forced_setting(
        messages.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        counts = Scratch(messages.sparkSession).store(counts)
    object_count = counts.filter("field_name IS NULL").select("messages").scalar()
    return counts.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        col("field_name").isin(*PAYMENT_FIELDS).alias("declared"),
        "messages",
        (col("messages") / object_count).alias("share"),
        "first_received_at",
    )


def find_conflicting_versions(landed: DataFrame) -> DataFrame:
    """Find transactions ingested with conflicting content, and list the fields that differ between versions.

    Duplicates are rare, so they are identified by transaction id before full rows are compared.
    """
    content_fields = [field for field in PAYMENT_FIELDS if field != "transaction_id"]
    valid_payments = filter_valid_payments(landed)
    duplicate_ids = reusable(
        valid_payments.groupBy("transaction_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    versions = (
        skew_aware_join(valid_payments, duplicate_ids, ["transaction_id"], "left_semi")
        .groupBy(*PAYMENT_FIELDS)
        .agg(
            count("*").alias("copies"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
    )
    differing_fields = [
        when(
            expr(
                f"min({field}) <> max({field}) OR count({field}) NOT IN (0, count(1))"
            ),
            field,
        )
        for field in content_fields
    ]
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *differing_fields).alias("differing_fields"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
        .filter("versions > 1")
    )


def profile_arrival_delays(
    landed: DataFrame, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Count rows per ingestion date, bucketed by the lag from event time to ingestion.

    Future-dated events matter as much as late rows: a single one advances the watermark for the whole stream.
    """
    delay_buckets = {
        "ahead": "delay < 0",
        "timely": f"delay >= 0 AND delay < {delay}",
        "within_hour": f"delay >= {delay} AND delay < {HOUR}",
        "within_day": f"delay >= {max(delay, HOUR)} AND delay < {DAY}",
        "later": f"delay >= {max(delay, DAY)}",
    }
    return (
        landed.filter("event_time IS NOT NULL")
        .withColumn("delay", unix_micros("ingested_at") - unix_micros("event_time"))
        .groupBy(utc_date("ingested_at").alias("ingested_date"))
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(expr(condition)).alias(name)
                for name, condition in delay_buckets.items()
            ],
            expr("greatest(-min(delay), 0) AS greatest_lead_micros"),
        )
    )


def profile_field_quality(landed: DataFrame) -> DataFrame:
    """Count missing and unusable values per ingestion date and payment field.

    Text is unusable if it is empty or padded with spaces, and a number if it isn't finite. All fields are
    columns of one aggregation, so the rows are scanned once and only the counts are shuffled.
    """
    unusable_predicates = {
        TEXT: "{0} = '' OR {0} <> trim({0})",
        DOUBLE: "NOT abs({0}) < double('Infinity')",
    }
    field_stats = [
        struct(
            lit(field.name).alias("field_name"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("missing"),
            count_if(
                expr(
                    unusable_predicates.get(field.dataType, "false").format(field.name)
                )
            ).alias("unusable"),
        )
        for field in PAYMENT_SCHEMA
    ]
    per_date = landed.groupBy(utc_date("ingested_at").alias("ingested_date")).agg(
        array(*field_stats).alias("fields")
    )
    return per_date.select("ingested_date", inline("fields"))


def _parse_with_event_clock(
    messages: DataFrame, fields: Sequence[str], batch_interval: int
) -> DataFrame:
    """Return `fields` and the event clock for valid messages, materializing them to avoid parsing the JSON twice."""
    parsed = valid_messages(messages, ["message_id", "received_at"]).select(
        *fields, "received_at"
    )
    return with_event_clock(
        Scratch(messages.sparkSession).store(parsed), batch_interval
    )


def _infer_json_type(value: Column) -> Column:
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    json_type_map = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'OBJECT', 'object', 'ARRAY', 'array')"
    )
    return when(value.isNull(), "null").otherwise(
        coalesce(try_element_at(json_type_map, spark_type), lit("number"))
    )
