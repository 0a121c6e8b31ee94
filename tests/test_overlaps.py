"""Interval overlap pairs against a brute-force check on random intervals."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerline.operators.temporal import interval_overlaps

d = dt.date


def _brute(rows):
    out = set()
    for k1, s1, e1 in rows:
        for k2, s2, e2 in rows:
            if k1 == k2 and s1 < s2 and e1 >= s1 and e2 >= s2 and s2 <= e1:
                out.add((k1, s1, s2, (min(e1, e2) - s2).days + 1))
    return out


def test_overlaps_match_brute_force(spark):
    rnd = random.Random(7)
    rows, seen = [], set()
    for _ in range(300):
        k = rnd.choice([1, 1, 1, 2, 3])  # key 1 is deliberately hot
        s = d(2018, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
        if (k, s) in seen:
            continue
        seen.add((k, s))
        rows.append((k, s, s + dt.timedelta(days=rnd.randint(-2, 20))))
    df = spark.createDataFrame(rows, "k long, s date, e date")
    got = {tuple(r) for r in interval_overlaps(df, "k", F.col("s"), F.col("e"), "start").collect()}
    assert got == _brute(rows)
