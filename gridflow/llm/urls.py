"""Column expressions for parsing URLs and extracting canonical links and meta refresh targets from HTML."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    translate,
    when,
)

from gridflow.functions.evaluation import let

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Query parameters used only for referral tracking.
_TRACKING_PARAMS = r"(?<=[?&])(?:utm_\w*|fbclid|gclid)=[^&]*&?"

# Tags inside comments and scripts are plain text. An unclosed comment or script extends to the end of the input.
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG = r"""(?i)<link\b[^<>]*?\srel\s*=\s*["']?\s*canonical\b[^<>]*"""
_REFRESH_TAG = r"""(?i)<meta\b[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b[^<>]*"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET = r"""(?i)[;,\s]url\s*=\s*["']?\s*([^"'\s]+)"""


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to the path, query or fragment, ASCII-lowercased; empty if absent."""
    return translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def extract_path(url: Column) -> Column:
    """Extract the path without the query or fragment; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment from a URL.

    Return null if the URL has no host.
    """
    host = regexp_replace(extract_host(url), r"^www\.|:(?:80|443)\z", "")
    path = regexp_replace(extract_path(url), r"/\z", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMS, ""), r"[?&]\z", ""
    )
    return when(host != "", concat(host, path, query))


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of the first canonical link and first refresh tag; null or empty if absent."""

    def extract_targets(markup: Column) -> Column:
        patterns = (_CANONICAL_TAG, _HREF), (_REFRESH_TAG, _REFRESH_TARGET)
        links = (
            regexp_extract(regexp_extract(markup, tag, 0), target, 1)
            for tag, target in patterns
        )
        return array_remove(
            array(*(replace(link, lit("&amp;"), lit("&")) for link in links)), ""
        )

    return when(
        html.rlike("(?i)canonical|refresh"),
        let(regexp_replace(html, _COMMENT_OR_SCRIPT, ""), extract_targets),
    )


def resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link against its page's URL. The scheme is omitted if the link has none."""
    link_path = regexp_extract(link, r"^[^?#]*", 0)
    base_dir = regexp_extract(extract_path(base_url), r"(?s)^.*/", 0)
    path = (
        when(link_path == "", extract_path(base_url))
        .when(link.startswith("/"), link_path)
        .otherwise(concat(when(base_dir == "", "/").otherwise(base_dir), link_path))
    )
    query = when(link.startswith("#"), _extract_url_part(base_url, 3)).otherwise(
        regexp_extract(link, r"^[^?#]*(\?[^#]*)", 1)
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit(":"), link))
        .otherwise(
            concat(
                lit("://"), extract_host(base_url), _remove_dot_segments(path), query
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(substr(path, lit(2)), "/"), lit(""), apply_segment)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
