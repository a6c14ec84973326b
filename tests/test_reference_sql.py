"""Each job with a reference SQL statement must return the same rows as DuckDB running that statement over the
same parquet tables, on the regular tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.oracle import assert_same
from tradeloom.plans import fetch_analysis


@pytest.mark.parametrize("name", ["classify_responses", "retry_disposition", "attempts_histogram",
                                  "hourly_response_mix", "gave_up_urls", "request_timing", "marker_only_blocks",
                                  "seed_coverage", "batch_completion", "resume_listing_crawl", "page_change_log"])
def test_reports_from_the_attempt_index(spark, sf001, name):
    index = fetch_analysis.fetch_attempt_index(spark, sf001)
    sql = getattr(fetch_analysis, f"{name.upper()}_SQL")
    assert_same(getattr(fetch_analysis, name)(spark, sf001, attempts=index), sf001, sql)
