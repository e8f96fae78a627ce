"""Column expressions for parsing URLs. A null URL, or one without ``://``, has empty parts."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    translate,
    when,
)

from tastevin.llm.expressions import or_empty

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A to Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def surt_key(url: Column | str) -> Column:
    """A key such as ``org,example)/a?b``, by which a site and its subdomains sort together.

    The scheme, user, port, a leading ``www`` and the fragment are left out.
    """
    hostname = regexp_replace(extract_host(url), r"^(?:.*@)?(?:www\.)?|:[0-9]*$", "")
    reversed_host = array_join(reverse(split(hostname, r"\.")), ",")
    path = when(extract_path(url) == "", "/").otherwise(extract_path(url))
    return concat(reversed_host, lit(")"), path, _extract_url_part(url, 3))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(or_empty(url), _URL_PATTERN, group)
