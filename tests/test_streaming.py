import datetime as dt

import pytest

from tradeloom.schemas import struct
from tradeloom.streaming.windows import ResponseWindows

DDL = "k STRING, v BIGINT, t BIGINT"


def _leaf_page(*products):
    """A made-up leaf page with one card for each (name, price)."""
    cards = "".join(f'<li class="mListPrc"><a href="/{n}"></a><h3>{n}</h3><span class="prc cp tcur">{p}</span></li>' for n, p in products)
    return f'<div class="absltdiv bgw"><ul>{cards}</ul></div>'


def test_windows_repeated_after_a_stop_count_once(spark, tmp_path):
    windows = ResponseWindows(spark, str(tmp_path / "windows"))
    at = lambda hour, minute: dt.datetime(2026, 1, 1, hour, minute)

    def batch(*rows):
        return spark.createDataFrame([(i, 1, t, 200, None) for i, t in rows], "request_id LONG, attempt LONG, fetched_at TIMESTAMP_NTZ, status INT, html STRING")

    windows.take(batch((1, at(1, 5)), (1, at(1, 5)), (2, at(1, 10))), 0)
    assert windows.closed().collect() == []
    second = batch((1, at(1, 5)), (3, at(2, 19)), (4, at(1, 0)))
    windows.take(second, 1)
    windows.take(second, 1)
    assert [(r.window_start, r.responses) for r in windows.closed().collect()] == [(at(1, 0), 2)]
    # A row exactly one hour behind still counts, an older one doesn't.
    windows.take(batch((5, at(1, 19)), (6, at(1, 18))), 2)
    windows.finish()
    assert sorted((r.window_start, r.responses) for r in windows.closed().collect()) == [(at(1, 0), 2), (at(1, 10), 2), (at(2, 10), 1)]
