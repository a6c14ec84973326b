"""Operators over the fetch log: one row per HTTP attempt, with replays (exact copies sharing
``(request_id, attempt)``) and late arrivals.

The page body is the only wide column. Every operator here evaluates what it needs from the body (response class,
marker test, content hash, length) in the scan stage, so shuffles move narrow rows; a body itself is only read once
its response has been chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.responses import BLOCK_MARKER, has_marker, is_blocked, is_ok_status, is_usable, response_class

ATTEMPT_KEY = ("request_id", "attempt")
LATEST_ORDER = ("fetched_at", "request_id", "attempt")


def classified(fetch_log: DataFrame, marker: str = BLOCK_MARKER) -> DataFrame:
    """Narrow attempt rows with their class; the body is dropped after the class is computed."""
    return fetch_log.select(
        "request_id", "attempt", "url", "fetched_at", "status",
        response_class("status", "html", marker).alias("class"),
    )


def distinct_attempts(df: DataFrame) -> DataFrame:
    """One row per ``(request_id, attempt)``; replays are exact copies, so any one of them stands for all."""
    return df.dropDuplicates(list(ATTEMPT_KEY))


def request_outcomes(fetch_log: DataFrame, max_retries: int = 5, marker: str = BLOCK_MARKER) -> DataFrame:
    """Per request: url and class of its highest attempt, distinct attempt count, and the outcome.

    One aggregate (one shuffle): the attempt set per request is bounded by the retry limit, so ``collect_set``
    de-duplicates replays without a separate distinct pass.
    """
    return outcomes_from_classes(classified(fetch_log, marker), max_retries)


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest of ``responses`` for each URL, with all columns; of replays, one stands for all.

    The choice is made on narrow rows: page bodies stay in the scan until it is known which ones are wanted. Only the
    chosen responses then cross a shuffle, unless there are too many of them to broadcast their keys.
    """
    newest = responses.groupBy("url").agg(F.max(F.struct(*LATEST_ORDER)).alias("_newest")).select(
        F.col("url").alias("_url"), *[F.col(f"_newest.{c}").alias(f"_{c}") for c in LATEST_ORDER])
    chosen = [F.col(c) == F.col(f"_{c}") for c in ("url", *LATEST_ORDER)]
    return responses.join(newest, chosen).select(*responses.columns).dropDuplicates(["url"])


def usable_pages(fetch_log: DataFrame, marker: str = BLOCK_MARKER) -> DataFrame:
    """Attempt rows a parser may use: 2xx, a body, and no marker."""
    return fetch_log.filter(is_usable("status", "html", marker))


def ok_urls(fetch_log: DataFrame, marker: str = BLOCK_MARKER) -> DataFrame:
    """Distinct URLs with at least one ok response (2xx and no marker in the body)."""
    ok = is_ok_status("status") & ~has_marker("html", marker)
    return fetch_log.filter(ok).select("url").distinct()




def attempt_index(fetch_log: DataFrame, marker: str = BLOCK_MARKER) -> DataFrame:
    """One narrow row per distinct attempt: its keys, time, status, class, whether the body carries the marker or
    exists at all, and the body's SHA-256 and length. Built once, it answers response reports without reading page
    bodies again."""
    return distinct_attempts(fetch_log.select(
        "request_id", "attempt", "url", "fetched_at", "status",
        response_class("status", "html", marker).alias("class"),
        has_marker("html", marker).alias("marker"),
        F.col("html").isNotNull().alias("has_body"),
        F.sha2("html", 256).alias("digest"),
        F.length("html").cast("int").alias("size"),
    ))


def outcomes_from_classes(attempts: DataFrame, max_retries: int = 5) -> DataFrame:
    """Per request outcome from classified attempt rows (request_id, attempt, url, class)."""
    per = attempts.groupBy("request_id").agg(
        F.size(F.collect_set("attempt")).cast("bigint").alias("attempts"),
        F.max_by(F.struct("url", "class"), "attempt").alias("_last"),
    )
    last_class = F.col("_last.class")
    outcome = (
        F.when(last_class == "ok", "done")
        .when(last_class == "rejected", "failed")
        .when(F.col("attempts") >= max_retries + 1, "gave_up")
        .otherwise("retry")
    )
    return per.select("request_id", F.col("_last.url").alias("url"), "attempts", last_class.alias("last_class"),
                      outcome.alias("outcome"))


__all__ = [
    "classified", "distinct_attempts", "request_outcomes", "latest_responses", "usable_pages", "ok_urls", "is_blocked",
    "attempt_index", "outcomes_from_classes",
]
