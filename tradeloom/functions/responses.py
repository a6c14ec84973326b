"""How the crawler judges an HTTP response.

First match wins:

- ``blocked``: status 403 or 429, or the body contains the CAPTCHA marker in any letter case (a bare substring test,
  so a normal page that loads a reCAPTCHA script counts as blocked);
- ``transient``: status 500, 502, 503 or 504, or no response at all (null status);
- ``ok``: any 2xx status;
- ``rejected``: everything else (404, 410, 301, ...), which never reaches a parser.

A page is *usable* by a parser when it is ``ok`` and has a body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_MARKER = "captcha"
BLOCK_STATUSES = (403, 429)
TRANSIENT_STATUSES = (500, 502, 503, 504)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_marker(html="html", marker: str = BLOCK_MARKER) -> Column:
    """True when the body contains the marker in any letter case; a null body contains nothing."""
    return F.coalesce(F.lower(_col(html)).contains(marker.lower()), F.lit(False))


def is_ok_status(status="status") -> Column:
    s = _col(status)
    return F.coalesce((s >= 200) & (s <= 299), F.lit(False))


def is_blocked(status="status", html="html", marker: str = BLOCK_MARKER) -> Column:
    return F.coalesce(_col(status).isin(*BLOCK_STATUSES), F.lit(False)) | has_marker(html, marker)


def response_class(status="status", html="html", marker: str = BLOCK_MARKER) -> Column:
    s = _col(status)
    return (
        F.when(is_blocked(s, html, marker), F.lit("blocked"))
        .when(s.isNull() | s.isin(*TRANSIENT_STATUSES), F.lit("transient"))
        .when(is_ok_status(s), F.lit("ok"))
        .otherwise(F.lit("rejected"))
    )


def is_usable(status="status", html="html", marker: str = BLOCK_MARKER) -> Column:
    """An ok response with a non-null body that does not carry the marker."""
    return is_ok_status(status) & _col(html).isNotNull() & ~has_marker(html, marker)


# The same rules as DuckDB SQL expressions over columns named status and html, for reference queries.
SQL_HAS_MARKER = "coalesce(contains(lower(html), 'captcha'), false)"
SQL_IS_OK = "coalesce(status BETWEEN 200 AND 299, false)"
SQL_USABLE = f"({SQL_IS_OK} AND html IS NOT NULL AND NOT {SQL_HAS_MARKER})"
SQL_CLASS = (
    f"CASE WHEN coalesce(status IN (403, 429), false) OR {SQL_HAS_MARKER} THEN 'blocked' "
    "WHEN status IS NULL OR status IN (500, 502, 503, 504) THEN 'transient' "
    f"WHEN {SQL_IS_OK} THEN 'ok' ELSE 'rejected' END"
)
