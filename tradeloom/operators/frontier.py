"""Frontier operators: which stored page answers a crawl request, and which records it yields for whom.

A frontier is a DataFrame of rows carrying category lineage and a URL to fetch. Extraction works on one page per
distinct URL; lineage is attached afterwards by an equi-join, so a URL listed twice yields its records twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.responses import has_marker, is_ok_status
from tradeloom.operators.fetchlog import latest_responses


def require_complete(df: DataFrame, cols, keep=()) -> DataFrame:
    """Keep rows whose ``cols`` are all non-null and non-empty (white space counts as content), projected to ``keep``
    and ``cols``; repeats stay."""
    cols = list(cols)
    out = df.select(*keep, *cols)
    for c in cols:
        out = out.filter(F.col(c).isNotNull() & (F.col(c) != ""))
    return out


def ok_responses(fetch_log: DataFrame, require_body: bool = True) -> DataFrame:
    """Ok responses: 2xx and no CAPTCHA marker in the body, and (by default) a body at all."""
    ok = is_ok_status("status") & ~has_marker("html")
    return fetch_log.filter(ok & F.col("html").isNotNull() if require_body else ok)


def pages_for(fetch_log: DataFrame, urls: DataFrame) -> DataFrame:
    """(url, html) of the latest ok response for each URL in ``urls`` (latest by fetched_at, request_id, attempt);
    an ok response without a body still counts as the latest page, and yields no records.

    The frontier URLs semi-join the log first, and the latest response per URL is chosen before any body is read.
    """
    wanted = urls.select("url").distinct()
    asked = ok_responses(fetch_log, require_body=False).join(wanted, "url", "left_semi")
    return latest_responses(asked).select("url", "html")


def attach_lineage(frontier: DataFrame, extracted: DataFrame, frontier_url: str, page_url: str) -> DataFrame:
    """Pair each frontier row with the records extracted from its page (exact URL match). Every frontier row keeps
    its own copy, so repeated frontier rows repeat their records."""
    return frontier.join(extracted, frontier[frontier_url] == extracted[page_url])
