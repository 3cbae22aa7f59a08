"""Resolve the "server not modified" revisits in a web archive into full responses.

When a conditional request reports that a page is unchanged, the crawler stores a revisit record with no payload.
If the validators match, the payload comes from the latest earlier full response for the same canonical URL, and
that response's headers are updated with those of the revisit (RFC 9111, sections 3.2 and 4.3.4).

Matching uses metadata only. Payloads are joined at the end, so they are shuffled just once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    crc32,
    expr,
    first,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from hourcast.llm.arrays import let
from hourcast.llm.asof import asof_lookup
from hourcast.llm.urls import canonical_url
from hourcast.llm.warc import get_header
from hourcast.runtime import checkpoint, with_pushdown_barrier

RESOLVED = "resolved"
NO_ORIGINAL = "no earlier response"
CHANGED = "validators differ"
UNVERIFIED = "no common validator"

# Headers that a revisit must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_CAPTURE_COLUMNS = (
    "record_id",
    "warc_type",
    "url",
    "date",
    "profile",
    "truncated",
    "status",
    "headers",
    "payload",
)
_IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200 AND truncated IS NOT TRUE AND payload IS NOT NULL"
_IS_REVISIT = "warc_type = 'revisit' AND coalesce(endswith(profile, '/server-not-modified'), status = 304)"


def resolve_revisits(captures: DataFrame, require_validator: bool = True) -> DataFrame:
    """Return one row per not-modified revisit in `captures`, which has the schema of `warc.parse_captures`.

    Each row has the revisit's `record_id`, `url`, `canonical_url` and `date`; the `outcome`; the `original_id` and
    `original_date` of the latest strictly earlier, untruncated response with status 200; and, if the outcome is
    `RESOLVED`, the merged `headers` and the `payload`. There is no fallback to older responses.

    ETags are compared (weak comparison) if both records have one; otherwise Last-Modified dates are. Revisits and
    responses with a null URL or date never match. Timestamp ties go to the response with the largest `record_id`.
    Responses are deduplicated, but duplicate revisits produce duplicate rows. Null headers are treated as empty.
    Payloads may have any length, including zero. Other columns are ignored, and input without revisits returns
    no rows.

    Args:
        require_validator: Whether to mark a revisit as `UNVERIFIED` if it shares no validator with its original.
    """
    fingerprint = xxhash64(
        "record_id", "url", "date", "headers", octet_length("payload"), crc32("payload")
    )
    derived_cols = {
        "is_full": expr(_IS_FULL_RESPONSE),
        "is_revisit": expr(_IS_REVISIT),
        "identity": fingerprint,
    }
    flagged = with_pushdown_barrier(
        captures.select(*_CAPTURE_COLUMNS), derived_cols
    ).withColumn("time", unix_micros("date"))
    metadata = checkpoint(
        flagged.filter("is_full OR is_revisit").select(
            "record_id",
            "url",
            "date",
            "time",
            "is_full",
            "identity",
            canonical_url(col("url")).alias("key"),
            coalesce("headers", array()).alias("headers"),
        )
    )
    responses = metadata.filter("is_full")
    revisits = metadata.filter("is_full IS NOT TRUE")

    # Both sides of each join below read directly from a checkpoint, so Spark can split skewed join keys.
    events = responses.select(
        "key", "time", struct("record_id", "identity", "time").alias("value")
    )
    matches = checkpoint(asof_lookup(revisits, events))
    originals = checkpoint(
        responses.groupBy(struct("record_id", "identity", "time").alias("value")).agg(
            first("headers").alias("stored"), count("*").alias("copies")
        )
    )
    joined = revisits.join(matches, ["key", "time"], "left").join(
        originals, "value", "left"
    )
    outcome = _resolution_outcome(col("stored"), col("headers"), require_validator)
    resolutions = checkpoint(
        joined.select(
            "record_id",
            "url",
            col("key").alias("canonical_url"),
            "date",
            outcome.alias("outcome"),
            col("value.record_id").alias("original_id"),
            timestamp_micros("value.time").alias("original_date"),
            when(
                outcome == RESOLVED, merge_headers(col("stored"), col("headers"))
            ).alias("headers"),
            "value",
            when(outcome == RESOLVED, col("copies")).otherwise(0).alias("copies"),
        )
    )
    payloads = flagged.filter("is_full").select(
        struct("record_id", "identity", "time").alias("value"), "payload"
    )
    return _with_payloads(resolutions, payloads).drop("value", "copies")


def merge_headers(stored: Column, updates: Column) -> Column:
    """Merge `updates` into `stored`, replacing all headers with the same name unless that name is protected.

    Names listed in the Connection header of `updates` are also protected. Updated headers come last.
    """

    def apply_updates(allowed_updates: Column) -> Column:
        names = transform(allowed_updates, lambda header: lower(header["name"]))
        return concat(
            let(names, lambda updated_names: _drop_headers(stored, updated_names)),
            allowed_updates,
        )

    hop_by_hop_names = split(
        lower(coalesce(get_header(updates, "Connection"), lit(""))), r"\s*,\s*"
    )
    protected_names = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    return let(
        let(protected_names, lambda names: _drop_headers(updates, names)), apply_updates
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    return F.filter(
        headers, lambda header: ~array_contains(names, lower(header["name"]))
    )


def _resolution_outcome(
    stored: Column, updates: Column, require_validator: bool
) -> Column:
    stored_etag, etag = (
        regexp_replace(get_header(headers, "ETag"), "^W/", "")
        for headers in (stored, updates)
    )
    is_match = coalesce(
        stored_etag == etag,
        get_header(stored, "Last-Modified") == get_header(updates, "Last-Modified"),
    )
    fallback = UNVERIFIED if require_validator else RESOLVED
    return (
        when(stored.isNull(), NO_ORIGINAL)
        .when(is_match, RESOLVED)
        .when(~is_match, CHANGED)
        .otherwise(fallback)
    )


def _with_payloads(resolutions: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join the original payloads. Only payloads stored more than once incur the cost of deduplication."""
    single_copy = resolutions.filter("copies = 1")
    multi_copy = resolutions.filter("copies > 1")
    parts = [
        resolutions.filter("copies = 0").withColumn("payload", lit(None)),
        single_copy.join(payloads, "value"),
    ]
    if not multi_copy.isEmpty():
        deduplicated = checkpoint(
            payloads.join(multi_copy, "value", "left_semi").dropDuplicates(["value"])
        )
        parts.append(multi_copy.join(deduplicated, "value"))
    return reduce(DataFrame.unionByName, parts)
