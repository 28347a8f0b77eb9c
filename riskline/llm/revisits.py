"""Resolve a web archive's "not modified" revisit records to full responses.

When a recrawl returns HTTP 304, the crawler stores only the headers, in a WARC `revisit` record with the
server-not-modified profile. If the cache validators match, the payload comes from the latest earlier full response
for the same URL, and that response's headers are updated from the revisit's (RFC 9111, section 4.3.4).

The as-of join uses only URLs and timestamps, and splits hot URLs across tasks to handle skew. Payloads are shuffled
once, and when there are few revisits, unreferenced payloads are filtered out first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    instr,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    transform,
    trim,
    unix_micros,
    when,
)

from riskline.llm.urls import canonicalize_url
from riskline.llm.workspace import kept, workspace
from riskline.operators.running import Frame, Running, with_running_aggregates
from riskline.operators.skew import skew_aware_join, prefilter_by_keys

# Headers that a 304 may update. All others describe the stored payload or are connection-specific.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_BLANK_LINE = "\r\n\r\n"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the uncompressed WARC record in each row's binary `record` column.

    Returns `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile` and `is_truncated`, plus the HTTP
    response's `status`, `headers` (an array of `name`/`value` structs) and `payload`. Missing or malformed fields
    are null. A record is truncated if it has a WARC-Truncated header or its block is shorter than Content-Length.
    """

    def get_warc_field(name: str) -> Column:
        return nullif(
            trim(regexp_extract("head", rf"\n(?i:{name}):([^\r\n]*)", 1)), lit("")
        )

    def extract_head(message_col: str) -> Column:
        return substring_index(col(message_col).cast("string"), _BLANK_LINE, 1)

    def extract_body(message_col: str, head_col: str, length: Column) -> Column:
        return substr(
            message_col, octet_length(head_col) + len(_BLANK_LINE) + 1, length
        )

    def parse_header(line: Column) -> Column:
        value = substr(line, instr(line, ":") + 1)
        return struct(
            substring_index(line, ":", 1).alias("name"),
            btrim(value, lit(" \t")).alias("value"),
        )

    unfolded_head = regexp_replace("http_head", r"\r\n[ \t]+", " ")
    header_lines = regexp_extract_all(unfolded_head, lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1)
    return (
        raw_df.select("record", extract_head("record").alias("head"))
        .withColumn("length", get_warc_field("Content-Length").try_cast("int"))
        .withColumn("block", extract_body("record", "head", col("length")))
        .withColumn("http_head", extract_head("block"))
        .withColumn(
            "status",
            regexp_extract("http_head", r"^HTTP/[\d.]+ (\d{3})", 1).try_cast("int"),
        )
        .select(
            get_warc_field("WARC-Record-ID").alias("record_id"),
            lower(get_warc_field("WARC-Type")).alias("warc_type"),
            get_warc_field("WARC-Target-URI").alias("target_uri"),
            get_warc_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
            get_warc_field("WARC-Profile").alias("profile"),
            (
                get_warc_field("WARC-Truncated").isNotNull()
                | (octet_length("block") < col("length"))
            ).alias("is_truncated"),
            "status",
            when(isnotnull("status"), transform(header_lines, parse_header)).alias(
                "headers"
            ),
            when(
                isnotnull("status"), extract_body("block", "http_head", col("length"))
            ).alias("payload"),
        )
    )


def resolve_revisits(
    records_df: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in `records_df`, which has the output schema of `parse_records`.

    Each row has the revisit's `record_id`, `target_uri`, canonical `url` and `warc_date`; the `response_id` and
    `response_date` of the latest strictly earlier full response with status 200; and an `outcome`:

    - `resolved`: the merged `headers` and the `payload` are populated (they are null for other outcomes);
    - `validator_mismatch`: the ETags differ or, unless both records have an ETag, the Last-Modified values do;
    - `no_common_validator`: at least one record has a validator, but they share no validator type;
    - `no_earlier_response`;
    - `invalid_record`: the revisit has no date or no valid URL.

    Responses with the same timestamp are tie-broken by highest record ID. Revisits are not deduplicated.
    """
    is_full_response = (
        (col("warc_type") == "response")
        & (col("status") == 200)
        & ~col("is_truncated").eqNullSafe(True)
        & isnotnull("payload")
    )
    is_revisit = (col("warc_type") == "revisit") & col("profile").endswith(
        "/revisit/server-not-modified"
    )
    # Drop rows with explode rather than a filter: predicate pushdown would repeat the parsing for each field.
    keyed_df = records_df.select(
        explode(
            when(is_full_response, array(lit(True))).when(is_revisit, array(lit(False)))
        ).alias("is_full"),
        *("record_id", "target_uri", "warc_date", "headers", "payload"),
    ).withColumns(
        {"url": canonicalize_url("target_uri"), "at": unix_micros("warc_date")}
    )

    revisits_df = _with_response_times(keyed_df)
    join_keys = ["url", "response_at"]
    matched_df = revisits_df.filter(isnotnull("response_at"))
    candidates_df = keyed_df.filter("is_full").selectExpr(
        "inline(array(struct(url, at AS response_at)))",
        "struct(record_id, headers, payload) AS response",
    )
    responses_df = (
        prefilter_by_keys(candidates_df, matched_df.select(*join_keys))
        .groupBy(*join_keys)
        .agg(F.max("response").alias("response"))
    )
    joined_df = skew_aware_join(matched_df, responses_df, join_keys).unionByName(
        revisits_df.filter(isnull("response_at")), allowMissingColumns=True
    )

    new_headers = col("revisit.headers")
    old_headers = col("response.headers")
    is_resolved = col("outcome") == "resolved"
    outcome = (
        when(isnull("url") | isnull("revisit.warc_date"), "invalid_record")
        .when(isnull("response_at"), "no_earlier_response")
        .otherwise(_compare_validators(new_headers, old_headers))
    )
    return joined_df.withColumn("outcome", outcome).select(
        "revisit.record_id",
        "revisit.target_uri",
        "url",
        "revisit.warc_date",
        "outcome",
        col("response.record_id").alias("response_id"),
        timestamp_micros("response_at").alias("response_date"),
        when(
            is_resolved, _merge_headers(new_headers, old_headers, permitted_headers)
        ).alias("headers"),
        when(is_resolved, col("response.payload")).alias("payload"),
    )


def _with_response_times(keyed_df: DataFrame) -> DataFrame:
    """Return each `revisit` with its `url` and `response_at`, the time of that URL's latest earlier full response."""
    revisit = when(
        ~col("is_full"), struct("record_id", "target_uri", "warc_date", "headers")
    ).alias("revisit")
    has_join_keys = isnotnull("url") & isnotnull("at")
    latest_response_at = Running(F.max, when(col("is_full"), col("at")), Frame.EARLIER)
    with workspace(keyed_df.sparkSession) as scratch:
        timeline_df = scratch.store(keyed_df.select("url", "at", "is_full", revisit))
        as_of_df = with_running_aggregates(
            timeline_df.filter(has_join_keys),
            ["url"],
            ["at"],
            response_at=latest_response_at,
        )
        combined_df = as_of_df.unionByName(
            timeline_df.filter(~has_join_keys), allowMissingColumns=True
        )
        return kept(
            combined_df.filter("NOT is_full").select("url", "response_at", "revisit")
        )


def _get_header_value(headers: Column, name: str) -> Column:
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _compare_validators(new_headers: Column, old_headers: Column) -> Column:
    """Return the validation outcome. A new strong ETag matches only the strong form; a weak one matches either."""
    new_etag, old_etag, new_modified, old_modified = (
        _get_header_value(headers, name)
        for name in ("etag", "last-modified")
        for headers in (new_headers, old_headers)
    )
    is_match = coalesce(
        (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag)),
        new_modified == old_modified,
    )
    return (
        when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .when(
            coalesce(new_etag, old_etag, new_modified, old_modified).isNull(),
            "resolved",
        )
        .otherwise("no_common_validator")
    )


def _merge_headers(
    new_headers: Column, old_headers: Column, permitted_headers: Sequence[str]
) -> Column:
    """Append the permitted new headers to the old ones, dropping any old headers that they override."""
    new_headers, old_headers = coalesce(new_headers, array()), coalesce(
        old_headers, array()
    )

    def is_permitted(header: Column) -> Column:
        return (
            lower(header["name"])
            .isin([name.lower() for name in permitted_headers])
            .eqNullSafe(True)
        )

    def is_overridden(header: Column) -> Column:
        has_new_value = exists(
            new_headers,
            lambda other: lower(other["name"]).eqNullSafe(lower(header["name"])),
        )
        return is_permitted(header) & has_new_value

    return concat(
        F.filter(old_headers, lambda header: ~is_overridden(header)),
        F.filter(new_headers, is_permitted),
    )
