"""Column expressions that extract canonical URL components and accept any string, including malformed URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an optional scheme and userinfo, the host (group 1), an optional port, the path (2) and the query (3).
URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)(\?[^#\s]+)?"
)


def url_host(url: Column) -> Column:
    """Return the lowercase host without its port or leading and trailing dots, or null if there is none."""
    return F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def url_segments(url: Column) -> Column:
    """Return the non-empty path segments, so repeated and trailing slashes are ignored."""
    return F.array_remove(F.split(F.regexp_extract(url, URL_PATTERN, 2), "/"), "")


def url_query(url: Column) -> Column:
    """Return the query string with its leading ``?``, or an empty string. The fragment is excluded."""
    return F.regexp_extract(url, URL_PATTERN, 3)
