"""Reports over the fetch log: response classes, retry outcomes, the page store, freshness and crawl progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.functions.responses import (
    BLOCK_MARKER, SQL_CLASS, SQL_HAS_MARKER, SQL_IS_OK, SQL_USABLE, has_marker, is_blocked, is_ok_status,
    is_usable, response_class,
)
from tradeloom.functions.runs import timestamp_literal
from tradeloom.functions.text import duckdb_strip_unicode, strip_unicode
from tradeloom.operators.fetchlog import (
    attempt_index, classified, distinct_attempts, latest_responses, ok_urls, outcomes_from_classes, request_outcomes,
    usable_pages,
)
from tradeloom.session import scratch_path
from tradeloom.sources.tables import read_table

FETCH_NARROW = ("request_id", "attempt", "url", "fetched_at", "status")


def _fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


# Replayed rows removed, as a DuckDB relation for the reference queries.
_SQL_FETCH = "(SELECT DISTINCT ON (request_id, attempt) * FROM fetch_log)"


ATTEMPT_INDEX = (
    "request_id BIGINT, attempt BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, status INT, class STRING, "
    "marker BOOLEAN, has_body BOOLEAN, digest STRING, size INT"
)


def fetch_attempt_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the narrow per-attempt index of the fetch log (class, marker and body flags, body digest and length;
    one row per distinct attempt), partitioned by fetch date, and return it as read back.

    Page bodies dominate the log's size; the response reports below accept this index as ``attempts`` and then
    never read a body again, so a deployment builds it once per landing and runs every report from it.
    """
    from tradeloom.schemas import struct

    out = out_dir or scratch_path(spark, "attempt-index")
    index = attempt_index(_fetch_log(spark, data_dir)).withColumn("fetch_date", F.to_date("fetched_at"))
    index.write.mode("overwrite").partitionBy("fetch_date").parquet(out)
    return spark.read.schema(struct(ATTEMPT_INDEX + ", fetch_date DATE")).parquet(out).drop("fetch_date")


FETCH_ATTEMPT_INDEX_SQL = f"""SELECT request_id, attempt, url, fetched_at, status, {SQL_CLASS} AS class,
  {SQL_HAS_MARKER} AS marker, html IS NOT NULL AS has_body, sha256(html) AS digest, CAST(length(html) AS INT) AS size
FROM {_SQL_FETCH}"""


def _classified(spark: SparkSession, data_dir: str, attempts: DataFrame | None, marker: str = BLOCK_MARKER):
    if attempts is not None:
        return attempts.select("request_id", "attempt", "url", "fetched_at", "status", "class")
    return distinct_attempts(classified(_fetch_log(spark, data_dir), marker))


def classify_responses(spark: SparkSession, data_dir: str, marker: str = BLOCK_MARKER,
                       attempts: DataFrame | None = None) -> DataFrame:
    """Every distinct stored attempt labelled ok, blocked, transient or rejected (from the attempt index when one
    is given)."""
    return _classified(spark, data_dir, attempts, marker)


CLASSIFY_RESPONSES_SQL = f"""SELECT request_id, attempt, url, fetched_at, status, {SQL_CLASS} AS class
FROM {_SQL_FETCH}"""


def retry_disposition(spark: SparkSession, data_dir: str, max_retries: int = 5,
                      attempts: DataFrame | None = None) -> DataFrame:
    """Each request's outcome from its attempts: done, failed, retry, or gave_up after the retry limit."""
    if attempts is not None:
        return outcomes_from_classes(attempts, max_retries)
    return request_outcomes(_fetch_log(spark, data_dir), max_retries)


_SQL_OUTCOMES = f"""outcomes AS (
  SELECT request_id, count(DISTINCT attempt) AS attempts,
         arg_max(url, attempt) AS url, arg_max({SQL_CLASS}, attempt) AS last_class
  FROM fetch_log GROUP BY request_id
),
disp AS (
  SELECT request_id, url, attempts, last_class,
    CASE WHEN last_class = 'ok' THEN 'done' WHEN last_class = 'rejected' THEN 'failed'
         WHEN attempts >= 6 THEN 'gave_up' ELSE 'retry' END AS outcome
  FROM outcomes
)"""

RETRY_DISPOSITION_SQL = f"WITH {_SQL_OUTCOMES} SELECT request_id, url, attempts, last_class, outcome FROM disp"


def attempts_histogram(spark: SparkSession, data_dir: str, attempts: DataFrame | None = None) -> DataFrame:
    """How many requests needed each number of attempts, by final outcome."""
    outcomes = retry_disposition(spark, data_dir, attempts=attempts)
    return outcomes.groupBy("attempts", "outcome").agg(F.count("*").alias("requests"))


ATTEMPTS_HISTOGRAM_SQL = f"WITH {_SQL_OUTCOMES} SELECT attempts, outcome, count(*) AS requests FROM disp GROUP BY ALL"


def hourly_response_mix(spark: SparkSession, data_dir: str, attempts: DataFrame | None = None) -> DataFrame:
    """Responses per hour of fetch time and class; late rows count in the hour they were fetched."""
    rows = _classified(spark, data_dir, attempts)
    return rows.groupBy(F.date_trunc("hour", "fetched_at").alias("hour"), "class").agg(
        F.count("*").alias("responses")
    )


HOURLY_RESPONSE_MIX_SQL = f"""SELECT date_trunc('hour', fetched_at) AS hour, {SQL_CLASS} AS class, count(*) AS responses
FROM {_SQL_FETCH} GROUP BY ALL"""


def gave_up_urls(spark: SparkSession, data_dir: str, max_retries: int = 5,
                 attempts: DataFrame | None = None) -> DataFrame:
    """URLs with a request that exhausted its retries and no ok attempt at all, for a targeted re-crawl."""
    rows = _classified(spark, data_dir, attempts).select("request_id", "url", "fetched_at", "class")
    if attempts is not None:
        outcomes = outcomes_from_classes(attempts, max_retries).select("request_id", "outcome")
    else:
        outcomes = request_outcomes(_fetch_log(spark, data_dir), max_retries).select("request_id", "outcome")
    joined = rows.join(outcomes, "request_id")
    per_url = joined.groupBy("url").agg(
        F.count_distinct(F.when(F.col("outcome") == "gave_up", F.col("request_id"))).alias("gave_up_requests"),
        F.count_if(F.col("class") == "ok").alias("_oks"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_url.filter((F.col("gave_up_requests") > 0) & (F.col("_oks") == 0)).select(
        "url", "gave_up_requests", "last_fetched_at"
    )


GAVE_UP_URLS_SQL = f"""WITH {_SQL_OUTCOMES},
rows AS (SELECT f.request_id, f.url, f.fetched_at, {SQL_CLASS} AS class, d.outcome
         FROM fetch_log f JOIN disp d USING (request_id))
SELECT url, count(DISTINCT request_id) FILTER (WHERE outcome = 'gave_up') AS gave_up_requests,
       max(fetched_at) AS last_fetched_at
FROM rows GROUP BY url
HAVING count(DISTINCT request_id) FILTER (WHERE outcome = 'gave_up') > 0 AND count(*) FILTER (WHERE class = 'ok') = 0"""


def request_timing(spark: SparkSession, data_dir: str, attempts: DataFrame | None = None) -> DataFrame:
    """Per request: attempts, first and last attempt time, the span in whole seconds, and blocked attempts."""
    if attempts is not None:
        rows = attempts.select("request_id", "attempt", "fetched_at", (F.col("class") == "blocked").alias("_blocked"))
    else:
        rows = _fetch_log(spark, data_dir).select(
            "request_id", "attempt", "fetched_at", is_blocked("status", "html").alias("_blocked")
        )
    per = rows.groupBy("request_id").agg(
        F.size(F.collect_set("attempt")).cast("bigint").alias("attempts"),
        F.min_by("fetched_at", "attempt").alias("first_at"),
        F.max_by("fetched_at", "attempt").alias("last_at"),
        F.size(F.collect_set(F.when(F.col("_blocked"), F.col("attempt")))).cast("bigint").alias("blocked_attempts"),
    )
    span = F.expr("timestampdiff(MICROSECOND, first_at, last_at) DIV 1000000").cast("bigint")
    return per.select("request_id", "attempts", "first_at", "last_at", span.alias("span_seconds"), "blocked_attempts")


REQUEST_TIMING_SQL = f"""WITH f AS (SELECT *, coalesce(status IN (403, 429), false) OR {SQL_HAS_MARKER} AS blocked
                        FROM {_SQL_FETCH})
SELECT request_id, count(*) AS attempts, arg_min(fetched_at, attempt) AS first_at,
  arg_max(fetched_at, attempt) AS last_at,
  CAST(trunc((epoch_us(arg_max(fetched_at, attempt)) - epoch_us(arg_min(fetched_at, attempt))) / 1000000.0) AS BIGINT)
    AS span_seconds,
  count(*) FILTER (WHERE blocked) AS blocked_attempts
FROM f GROUP BY request_id"""


def marker_only_blocks(spark: SparkSession, data_dir: str, marker: str = BLOCK_MARKER,
                       attempts: DataFrame | None = None) -> DataFrame:
    """URLs whose 2xx responses were judged blocked only because the body mentions the marker."""
    if attempts is not None:
        flag = F.col("marker")
        source = attempts
    else:
        flag = has_marker("html", marker)
        source = _fetch_log(spark, data_dir)
    rows = distinct_attempts(
        source.select(
            "request_id", "attempt", "url",
            (is_ok_status("status") & flag).alias("_marker"),
            (is_ok_status("status") & ~flag).alias("_ok"),
            F.coalesce(F.col("status").isin(403, 429), F.lit(False)).alias("_status_block"),
        )
    )
    return (
        rows.groupBy("url")
        .agg(F.count_if("_marker").alias("marker_blocks"), F.count_if("_ok").alias("oks"),
             F.count_if("_status_block").alias("status_blocks"))
        .filter(F.col("marker_blocks") > 0)
    )


MARKER_ONLY_BLOCKS_SQL = f"""SELECT url,
  count(*) FILTER (WHERE {SQL_IS_OK} AND {SQL_HAS_MARKER}) AS marker_blocks,
  count(*) FILTER (WHERE {SQL_IS_OK} AND NOT {SQL_HAS_MARKER}) AS oks,
  count(*) FILTER (WHERE coalesce(status IN (403, 429), false)) AS status_blocks
FROM {_SQL_FETCH} GROUP BY url HAVING count(*) FILTER (WHERE {SQL_IS_OK} AND {SQL_HAS_MARKER}) > 0"""


def latest_ok_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The page store: per URL the latest usable response and the number of usable attempts, written as a table
    clustered by URL and read back."""
    usable = usable_pages(_fetch_log(spark, data_dir))
    counts = distinct_attempts(usable.select("url", "request_id", "attempt")).groupBy("url").agg(
        F.count("*").alias("oks")
    )
    store = latest_responses(usable).join(counts, "url").select("url", "request_id", "attempt", "fetched_at", "html", "oks")
    out = out_dir or scratch_path(spark, "page-store")
    store.repartition("url").sortWithinPartitions("url").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


LATEST_OK_PAGES_SQL = f"""SELECT url, arg_max(request_id, (fetched_at, request_id, attempt)) AS request_id,
  arg_max(attempt, (fetched_at, request_id, attempt)) AS attempt, max(fetched_at) AS fetched_at,
  arg_max(html, (fetched_at, request_id, attempt)) AS html, count(*) AS oks
FROM {_SQL_FETCH} WHERE {SQL_USABLE} GROUP BY url"""


def page_change_log(spark: SparkSession, data_dir: str, attempts: DataFrame | None = None) -> DataFrame:
    """Usable fetches whose body differs from the previous usable fetch of the same URL.

    Bodies are compared by SHA-256 and length computed in the scan stage, so only narrow rows move. A URL's
    fetches are ordered hour by hour (see :func:`tradeloom.operators.sequences.with_previous`), so a URL fetched
    far more often than others does not end up ordered in a single task.
    """
    from tradeloom.operators.sequences import with_previous

    if attempts is not None:
        usable = is_ok_status("status") & F.col("has_body") & ~F.col("marker")
        rows = attempts.filter(usable).select("request_id", "attempt", "url", "fetched_at", "digest", "size")
    else:
        rows = distinct_attempts(
            usable_pages(_fetch_log(spark, data_dir)).select(
                "request_id", "attempt", "url", "fetched_at",
                F.sha2("html", 256).alias("digest"), F.length("html").alias("size"),
            )
        )
    seq = with_previous(rows, ["url"], ["fetched_at", "request_id", "attempt"],
                        F.date_trunc("hour", "fetched_at"), ["fetched_at", "digest", "size"])
    return (
        seq.filter(F.col("previous_digest").isNotNull() & (F.col("previous_digest") != F.col("digest")))
        .select("request_id", "attempt", "url", "fetched_at", "previous_fetched_at",
                (F.col("size") - F.col("previous_size")).cast("int").alias("size_change"))
    )


PAGE_CHANGE_LOG_SQL = f"""WITH u AS (SELECT * FROM {_SQL_FETCH} WHERE {SQL_USABLE}),
w AS (SELECT request_id, attempt, url, fetched_at, html,
        lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, request_id, attempt) AS previous_fetched_at,
        lag(html) OVER (PARTITION BY url ORDER BY fetched_at, request_id, attempt) AS prev_html
      FROM u)
SELECT request_id, attempt, url, fetched_at, previous_fetched_at,
       CAST(length(html) - length(prev_html) AS INT) AS size_change
FROM w WHERE prev_html IS NOT NULL AND prev_html <> html"""


def _leaf_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    url = F.col("sub_sub_category_url")
    return (
        read_table(spark, data_dir, "leaf_feed", ["sub_sub_category_url"])
        .filter(url.isNotNull() & (url != ""))
        .select(url.alias("url"))
        .distinct()
    )


DEFAULT_AS_OF = dt.datetime(2026, 11, 9, 12, 0, 0)


def fresh_pages(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                ttl_seconds: int | None = 3600) -> DataFrame:
    """Per leaf URL, the response a page cache would serve at ``as_of``, or ``stale`` when there is none.

    The time range is a plain filter on ``fetched_at`` and reaches the parquet scan; blocked and transient
    responses are never served.
    """
    frontier = _leaf_urls(spark, data_dir)
    fetch = _fetch_log(spark, data_dir)
    ts = F.col("fetched_at")
    window = ts <= timestamp_literal(as_of)
    if ttl_seconds is not None:
        window = window & (ts >= timestamp_literal(as_of - dt.timedelta(seconds=ttl_seconds)))
    cls = response_class("status", "html")
    candidates = fetch.filter(window).filter(~cls.isin("blocked", "transient")).join(frontier, "url", "left_semi")
    return frontier.join(latest_responses(candidates), "url", "left").select(
        "url", "request_id", "attempt", "fetched_at", "status", "html", F.col("request_id").isNull().alias("stale"))


FRESH_PAGES_SQL = f"""WITH frontier AS (
  SELECT DISTINCT sub_sub_category_url AS url FROM leaf_feed
  WHERE sub_sub_category_url IS NOT NULL AND sub_sub_category_url <> ''
),
cand AS (
  SELECT * FROM fetch_log
  WHERE fetched_at <= TIMESTAMP '2026-11-09 12:00:00' AND fetched_at >= TIMESTAMP '2026-11-09 11:00:00'
    AND {SQL_CLASS} NOT IN ('blocked', 'transient')
),
latest AS (
  SELECT url, request_id, attempt, fetched_at, status, html FROM cand
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, request_id DESC, attempt DESC) = 1
)
SELECT f.url, l.request_id, l.attempt, l.fetched_at, l.status, l.html, l.url IS NULL AS stale
FROM frontier f LEFT JOIN latest l ON f.url = l.url"""


def _leaf_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("category", "sub_category", "sub_sub_category", "sub_sub_category_url")
    df = read_table(spark, data_dir, "leaf_feed", list(cols))
    for c in cols:
        df = df.filter(F.col(c).isNotNull() & (F.col(c) != ""))
    return df.distinct()


_SQL_LEAF_FRONTIER = """frontier AS (
  SELECT DISTINCT category, sub_category, sub_sub_category, sub_sub_category_url FROM leaf_feed
  WHERE category <> '' AND sub_category <> '' AND sub_sub_category <> '' AND sub_sub_category_url <> ''
),
done_urls AS (SELECT DISTINCT url FROM fetch_log WHERE """ + SQL_IS_OK + " AND NOT " + SQL_HAS_MARKER + ")"


def _done_urls(spark: SparkSession, data_dir: str, attempts: DataFrame | None) -> DataFrame:
    """Distinct URLs with an ok response (2xx, no marker), from the attempt index when one is given."""
    if attempts is not None:
        return attempts.filter(F.col("class") == "ok").select("url").distinct()
    return ok_urls(_fetch_log(spark, data_dir))


def batch_completion(spark: SparkSession, data_dir: str, attempts: DataFrame | None = None) -> DataFrame:
    """Per listing batch (sub-category name): leaf pages expected, fetched and pending, and readiness."""
    frontier = _leaf_frontier(spark, data_dir)
    done = _done_urls(spark, data_dir, attempts).withColumn("_done", F.lit(True))
    marked = frontier.join(done, frontier["sub_sub_category_url"] == done["url"], "left")
    return (
        marked.groupBy("sub_category")
        .agg(F.count("*").alias("expected"), F.count("_done").alias("done"))
        .withColumn("pending", F.col("expected") - F.col("done"))
        .withColumn("ready", F.col("pending") == 0)
    )


BATCH_COMPLETION_SQL = f"""WITH {_SQL_LEAF_FRONTIER}
SELECT sub_category, count(*) AS expected, count(d.url) AS done, count(*) - count(d.url) AS pending,
       count(*) = count(d.url) AS ready
FROM frontier f LEFT JOIN done_urls d ON f.sub_sub_category_url = d.url GROUP BY sub_category"""


def resume_listing_crawl(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         attempts: DataFrame | None = None) -> DataFrame:
    """The leaf pages still to fetch after a stopped crawl, written as JSON Lines for the restarted run."""
    frontier = _leaf_frontier(spark, data_dir)
    done = _done_urls(spark, data_dir, attempts)
    pending = frontier.join(done, frontier["sub_sub_category_url"] == done["url"], "left_anti")
    out = out_dir or scratch_path(spark, "pending-leaves")
    pending.write.mode("overwrite").option("ignoreNullFields", False).json(out)
    return spark.read.schema(
        "category STRING, sub_category STRING, sub_sub_category STRING, sub_sub_category_url STRING"
    ).json(out)


RESUME_LISTING_CRAWL_SQL = f"""WITH {_SQL_LEAF_FRONTIER}
SELECT * FROM frontier WHERE sub_sub_category_url NOT IN (SELECT url FROM done_urls)"""


def _seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = read_table(spark, data_dir, "seed_lines", ["line"]).select(strip_unicode("line").alias("seed_url"))
    return seeds.filter(F.col("seed_url") != "")


def seed_coverage(spark: SparkSession, data_dir: str, attempts: DataFrame | None = None) -> DataFrame:
    """Each seed URL's fetch history: requests, ok and blocked responses, and the last success."""
    seeds = _seeds(spark, data_dir).distinct()
    if attempts is not None:
        fetch = attempts.select(
            "request_id", "attempt", "url", "fetched_at",
            (is_ok_status("status") & F.col("has_body") & ~F.col("marker")).alias("_ok"),
            (F.col("class") == "blocked").alias("_blocked"),
        )
    else:
        fetch = _fetch_log(spark, data_dir).select(
            "request_id", "attempt", "url", "fetched_at",
            is_usable("status", "html").alias("_ok"), is_blocked("status", "html").alias("_blocked"),
        )
    hits = distinct_attempts(fetch.join(seeds, fetch["url"] == seeds["seed_url"], "left_semi"))
    per = hits.groupBy("url").agg(
        F.count_distinct("request_id").alias("requests"), F.count_if("_ok").alias("oks"),
        F.count_if("_blocked").alias("blocked"), F.max(F.when(F.col("_ok"), F.col("fetched_at"))).alias("last_ok_at"),
    )
    joined = seeds.join(per, seeds["seed_url"] == per["url"], "left")
    return joined.select(
        "seed_url", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "oks", "blocked")],
        "last_ok_at",
    )


_SQL_SEEDS = f"""seeds AS (
  SELECT DISTINCT {duckdb_strip_unicode('line')} AS seed_url FROM seed_lines WHERE {duckdb_strip_unicode('line')} <> ''
)"""

SEED_COVERAGE_SQL = f"""WITH {_SQL_SEEDS},
f AS (SELECT * FROM {_SQL_FETCH}),
per AS (
  SELECT s.seed_url, count(DISTINCT f.request_id) AS requests,
    count(f.url) FILTER (WHERE {SQL_USABLE.replace('status', 'f.status').replace('html', 'f.html')}) AS oks,
    count(f.url) FILTER (WHERE coalesce(f.status IN (403, 429), false)
                         OR coalesce(contains(lower(f.html), 'captcha'), false)) AS blocked,
    max(f.fetched_at) FILTER (WHERE {SQL_USABLE.replace('status', 'f.status').replace('html', 'f.html')}) AS last_ok_at
  FROM seeds s LEFT JOIN f ON f.url = s.seed_url GROUP BY s.seed_url
)
SELECT seed_url, requests, oks, blocked, last_ok_at FROM per"""


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched URLs that no frontier asked for: not a seed, staged sub-category URL or staged leaf URL."""
    seeds = _seeds(spark, data_dir).select(F.col("seed_url").alias("url"))
    subs = read_table(spark, data_dir, "subcategory_feed", ["sub_category_url"]).select(
        F.col("sub_category_url").alias("url"))
    leaves = read_table(spark, data_dir, "leaf_feed", ["sub_sub_category_url"]).select(
        F.col("sub_sub_category_url").alias("url"))
    frontier = seeds.unionByName(subs).unionByName(leaves).filter(F.col("url").isNotNull()).distinct()
    per = _fetch_log(spark, data_dir).groupBy("url").agg(
        F.count_distinct("request_id").alias("requests"), F.max("fetched_at").alias("last_fetched_at"))
    return per.join(frontier, "url", "left_anti")


ORPHAN_PAGES_SQL = f"""WITH frontier AS (
  SELECT {duckdb_strip_unicode('line')} AS url FROM seed_lines
  UNION SELECT sub_category_url FROM subcategory_feed UNION SELECT sub_sub_category_url FROM leaf_feed
)
SELECT url, count(DISTINCT request_id) AS requests, max(fetched_at) AS last_fetched_at
FROM fetch_log WHERE url NOT IN (SELECT url FROM frontier WHERE url IS NOT NULL) GROUP BY url"""
