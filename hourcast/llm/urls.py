"""URL canonicalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    char,
    concat,
    concat_ws,
    conv,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

from hourcast.llm.arrays import let

# Captures the scheme, host, port, path and query of an absolute URL (RFC 3986). Userinfo and fragment are skipped.
_URL_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"

# Query parameters used only for ad attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, so that equivalent URLs compare equal.

    The scheme and host are lowercased. Userinfo, default ports, the host's trailing dot, the fragment and tracking
    parameters are removed. Dot segments are resolved, percent-encodings are decoded for unreserved characters and
    uppercased otherwise, and query parameters are sorted by name. Differences in http vs. https, a `www.` prefix
    or a trailing slash are preserved, since a server may treat them as different resources.

    Input that isn't an absolute URL is only trimmed. Null or blank input returns null.
    """

    def canonicalize(trimmed: Column) -> Column:
        scheme, host, port, path, query = (
            regexp_extract(trimmed, _URL_PATTERN, group) for group in range(1, 6)
        )
        is_default_port = (port == "") | concat(lower(scheme), port).isin(
            "http80", "https443"
        )
        canonical = concat(
            lower(concat(scheme, lit("://"), rtrim(host, lit(".")))),
            when(is_default_port, "").otherwise(concat(lit(":"), port)),
            _remove_dot_segments(path),
            _normalize_query(query),
        )
        return when(scheme != "", canonical).when(trimmed != "", trimmed)

    return let(
        let(btrim(url, lit(" \t\r\n<>")), _normalize_percent_encoding), canonicalize
    )


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize(part: Column) -> Column:
        hex_code = upper(substring(part, 2, 2))
        decoded = char(conv(hex_code, 16, 10).cast("int"))
        normalized = when(decoded.rlike("[A-Za-z0-9._~-]"), decoded).otherwise(
            concat(lit("%"), hex_code)
        )
        return when(
            part.rlike(r"^%\p{XDigit}{2}"), concat(normalized, substr(part, lit(4)))
        ).otherwise(part)

    return when(
        url.contains("%"), array_join(transform(split(url, "(?=%)"), normalize), "")
    ).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "[^/]*/$", "")
        return (
            when(segment.isin("..", "../"), when(parent == "", "/").otherwise(parent))
            .when(segment.isin(".", "./"), acc)
            .otherwise(concat(acc, segment))
        )

    return aggregate(split(substr(path, lit(2)), "(?<=/)"), lit("/"), resolve_segment)


def _normalize_query(query: Column) -> Column:
    """Return `?` plus the non-tracking parameters, stably sorted by name, or an empty string if there are none."""
    params = F.filter(
        split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    keyed = transform(
        params,
        lambda pair, idx: struct(
            substring_index(pair, "=", 1), idx, pair.alias("pair")
        ),
    )
    return concat_ws(
        "?", lit(""), nullif(array_join(sort_array(keyed)["pair"], "&"), lit(""))
    )
