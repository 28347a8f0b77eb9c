"""URL canonicalization, so that equivalent URLs share one key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    when,
)

from riskline.llm.expressions import let

# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER = r"(?i)^(?:utm_\w+|gclid|fbclid|msclkid)(?:=|$)"


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical web archive key for `url`, or null if it is not an HTTP(S) URL with a host.

    Strips the scheme, user info, `www.`, default port, fragment and tracking parameters. Lowercases the host,
    resolves `.` and `..` path segments, and sorts the query parameters.
    """
    # Rewrite the URL as newline-delimited components so that a single regex match extracts them all.
    url_pattern = (
        r"(?i)^\s*<?(https?)://(?:[^/?#@\s]*@)?(?:www\.)?([^/?#\s<>:]+|\[[^\]\s]+\])(?::(\d*))?"
        r"(/[^?#\s>]*)?(?:\?([^#\s>]*))?(?:#\S*)?>?\s*$|(?s)^.*$"
    )

    def build_canonical_url(parts: Column) -> Column:
        scheme, host, port, path, query = (parts[i] for i in range(5))
        is_default_port = concat(lower(scheme), port).isin(
            "http", "http80", "https", "https443"
        )
        parameters = F.filter(
            split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
        )
        sorted_query = when(
            query != "", nullif(array_join(sort_array(parameters), "&"), lit(""))
        )
        authority = concat_ws(
            ":", rtrim(lower(host), lit(".")), when(~is_default_port, port)
        )
        path = (
            when(path == "", "/")
            .when(path.contains("/."), _remove_dot_segments(path))
            .otherwise(path)
        )
        return when(host != "", concat_ws("?", concat(authority, path), sorted_query))

    return let(
        split(regexp_replace(url, url_pattern, "$1\n$2\n$3\n$4\n$5"), "\n"),
        build_canonical_url,
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
