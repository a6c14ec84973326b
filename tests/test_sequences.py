import datetime as dt
import random

from pyspark.sql import functions as F

from tradeloom.operators.sequences import with_previous


def test_previous_row_across_chunks_matches_a_sequential_scan(spark):
    rnd = random.Random(2)
    start = dt.datetime(2026, 11, 2)
    rows = []
    for key in ("hot", "cold", "k3"):
        n = 2000 if key == "hot" else 30
        for i in range(n):
            # gaps of up to a few hours leave some hourly chunks empty
            rows.append((key, start + dt.timedelta(minutes=rnd.randrange(0, 60 * 72)), i, rnd.randrange(100)))
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP_NTZ, seq INT, v INT")
    got = {(r.k, r.seq): (r.previous_v, r.previous_seq)
           for r in with_previous(df, ["k"], ["ts", "seq"], F.date_trunc("hour", "ts"), ["v", "seq"]).collect()}
    expected = {}
    for key in ("hot", "cold", "k3"):
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        prev = None
        for r in ordered:
            expected[(key, r[2])] = (prev[3], prev[2]) if prev else (None, None)
            prev = r
    assert got == expected
