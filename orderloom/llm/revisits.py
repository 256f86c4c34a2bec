"""Resolve "server not modified" WARC revisit records to their original responses.

When a server answers a conditional request with 304, the crawler stores only the headers. The
payload comes from the latest earlier full response for the same URL, provided that the cache
validators match. Validation and header updates follow RFC 9111, sections 4.3.4 and 3.2.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import evaluate_once
from orderloom.operators.sliced_window import SlicedWindow

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# A 304 must not update hop-by-hop headers or headers that describe the stored payload.
PROTECTED_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization "
    "proxy-connection te trailer transfer-encoding upgrade "
    "content-digest content-encoding content-length content-md5 content-range content-type"
).split()
# Query parameters used only for referral tracking.
TRACKING_PARAMETER = r"(?i)^(utm_\w*|fbclid|gclid|msclkid)(=|$)"

_URL = r"(?s)^([^:/?#]+)://(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
_DEFAULT_PORT = r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$"
_ESCAPE = "%[0-9A-Fa-f]{2}"
_UNRESERVED = "[A-Za-z0-9._~-]"


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL based on RFC 3986, section 6.2.

    Lowercases the scheme and host, decodes percent-encoded unreserved characters, uppercases other
    escapes, resolves ``.`` and ``..`` segments, replaces an empty path with a slash, and sorts
    query parameters. Drops user info, the default port, tracking parameters and the fragment.
    Values not of the form ``scheme://...`` are only trimmed.
    """

    def canonicalize(uri: Column) -> Column:
        scheme, host, path, query = (
            F.regexp_extract(uri, _URL, group) for group in range(1, 5)
        )
        origin = F.lower(F.concat(scheme, F.lit("://"), host))
        params = F.split(query, "&")
        filtered_params = F.filter(
            params, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER)
        )
        return F.concat(
            F.regexp_replace(origin, _DEFAULT_PORT, "$1$2"),
            evaluate_once(path, _normalize_path),
            F.regexp_replace(
                F.array_join(F.sort_array(filtered_params), "&"), "^(?=.)", "?"
            ),
        )

    url = F.trim(url)
    return F.when(
        url.rlike(_URL), evaluate_once(_normalize_percent_encoding(url), canonicalize)
    ).otherwise(url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit in ``parse_records`` output to its original response.

    Returns one row per revisit. ``original_id`` and ``original_at`` come from the latest strictly
    earlier full response (status 200, not truncated) with the same ``canonical_url``. Timestamp
    ties are broken by the greatest id. The ``outcome`` is

    - ``resolved`` if the validators match or the revisit has none. The merged ``headers`` and the
      ``payload`` are populated only for this outcome;
    - ``validator_mismatch`` if they do not match, e.g. when the crawl is missing a newer version;
    - ``no_original`` if there is no such response, or the revisit's URL or timestamp is null.

    Responses with a null URL or timestamp are ignored, as are other record types and extra
    columns. Null headers are treated as empty. Duplicate responses count once, while duplicate
    revisits produce duplicate rows. Payloads are shuffled once, and captures of very frequent URLs
    are split across tasks to mitigate skew.
    """
    warc_type = F.col("warc_type")
    is_revisit = (warc_type == "revisit") & F.col("profile").contains(
        NOT_MODIFIED_PROFILE
    )
    is_full_response = (
        (warc_type == "response")
        & (F.col("status") == 200)
        & ~F.col("truncated").eqNullSafe(True)
    )
    has_url_and_timestamp = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    captures = records.where(
        is_revisit | is_full_response & has_url_and_timestamp
    ).select(
        "record_id",
        "url",
        canonical_url(F.col("url")).alias("canonical_url"),
        "captured_at",
        (warc_type == "response").alias("is_response"),
        F.coalesce("headers", F.array()).alias("headers"),
        "payload",
        F.xxhash64("headers", "payload").alias("content_hash"),
    )
    # Revisits sort before responses with the same timestamp, and null timestamps sort first.
    order_cols = ["captured_at", "is_response", "record_id", "content_hash"]
    window = SlicedWindow(["canonical_url"], order_cols)
    sliced = window.slice_heavy(captures)
    response = F.struct("record_id", "captured_at", "headers", "payload")
    with_original = window.with_latest(
        sliced, "original", F.when(F.col("is_response"), response)
    )

    stored_headers = F.col("original.headers")
    revisit_headers = F.col("headers")
    outcome = (
        F.when(F.col("original").isNull(), "no_original")
        .when(_validators_match(stored_headers, revisit_headers), "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        with_original.where(~F.col("is_response"))
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            "outcome",
            F.col("original.record_id").alias("original_id"),
            F.col("original.captured_at").alias("original_at"),
            F.when(is_resolved, _merge_headers(stored_headers, revisit_headers)).alias(
                "headers"
            ),
            F.when(is_resolved, F.col("original.payload")).alias("payload"),
        )
    )


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        char = F.char(F.conv(F.substring(part, 2, 2), 16, 10).cast("int"))
        prefix = F.when(char.rlike(_UNRESERVED), char).otherwise(
            F.upper(F.substring(part, 1, 3))
        )
        normalized = F.concat(prefix, F.substr(part, F.lit(4)))
        return F.when(part.rlike(f"^{_ESCAPE}"), normalized).otherwise(part)

    parts = F.transform(F.split(url, f"(?={_ESCAPE})"), normalize_escape)
    return F.when(url.contains("%"), F.array_join(parts, "")).otherwise(url)


def _normalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    resolved = F.aggregate(segments, F.lit(""), resolve_segment)
    return F.when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Compare ETags if both sides have one, otherwise fall back to Last-Modified.

    A strong revisit ETag requires a strong stored ETag. A revisit with no validators always
    matches.
    """
    stored_etag, etag = (
        F.get(_get_header_values(h, "etag"), 0)
        for h in (stored_headers, revisit_headers)
    )
    stored_date, date = (
        F.get(_get_header_values(h, "last-modified"), 0)
        for h in (stored_headers, revisit_headers)
    )
    etags_match = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    return F.coalesce(etags_match, date == stored_date, etag.isNull() & date.isNull())


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert revisit headers into the stored headers by name, placing the updates last.

    Protected headers and those listed in the revisit's Connection header are not updated.
    """
    connection_options = F.split(
        F.lower(F.array_join(_get_header_values(revisit_headers, "connection"), ",")),
        r"\s*,\s*",
    )

    def is_updatable(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~name.isin(PROTECTED_HEADERS) & ~F.array_contains(
            connection_options, name
        )

    def apply_updates(updates: Column) -> Column:
        def is_retained(old: Column) -> Column:
            return ~F.exists(
                updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
            )

        return F.concat(F.filter(stored_headers, is_retained), updates)

    return evaluate_once(F.filter(revisit_headers, is_updatable), apply_updates)
