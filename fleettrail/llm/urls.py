"""Column expressions for parsing URLs. None of them raises on a malformed URL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    split,
    trim,
    when,
)

# Every component is optional.
_URL = (
    r"^(?:([A-Za-z][A-Za-z0-9+.-]*+)://|//)?"  # 1: scheme
    r"(?:[^/?#]*@)?(\[[^\]/?#]*+\]|[^/?#:]*+)"  # 2: host
    r"(?::([^/?#]*+))?"  # 3: port
    r"([^?#]*+)"  # 4: path
    r"\??([^#]*+)"  # 5: query
)
_DEFAULT_PORTS = ("http:80", "https:443")


def normalize_whitespace(url: Column) -> Column:
    """Remove control characters, trim the URL and percent-encode inner spaces, as browsers do."""
    return replace(
        trim(regexp_replace(url, r"[\x00-\x1F\x7F]", "")), lit(" "), lit("%20")
    )


def host_labels(url: Column) -> Column:
    """Return the lowercase host labels in reverse order, starting with the top-level domain."""
    return reverse(array_remove(split(lower(_part(url, 2)), r"\."), ""))


def path_segments(url: Column) -> Column:
    """Return the non-empty segments of the URL path."""
    return array_remove(split(_part(url, 4), "/"), "")


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts URLs by domain, such as ``com,example,www)/a?b=1``.

    The scheme, credentials, default port and fragment are omitted. Null is treated as an empty URL.
    """
    url = coalesce(url, lit(""))
    scheme, port, path, query = (_part(url, group) for group in (1, 3, 4, 5))
    is_default_port = (port == "") | concat_ws(":", lower(scheme), port).isin(
        *_DEFAULT_PORTS
    )
    return concat(
        array_join(host_labels(url), ","),
        when(is_default_port, "").otherwise(concat(lit(":"), port)),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), query)),
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(normalize_whitespace(url), _URL, group)
