"""The windowed balance range equals the day-by-day recurrence, on random
histories with gaps, type changes and unknown types (made up for the test)."""

import datetime as dt
import random
from decimal import Decimal as D

from ledgerline import schemas as S
from ledgerline.operators import balances as B
from ledgerline.operators import turnover as T

d = dt.date
START, END = d(2018, 1, 1), d(2018, 1, 12)


def _history(seed: int):
    rnd = random.Random(seed)
    accounts, postings, snaps = [], [], []
    for rk in range(1, 9):
        day = START - dt.timedelta(days=rnd.randint(0, 2))
        while day <= END:
            length = rnd.randint(1, 6)
            last = day + dt.timedelta(days=length)
            ctype = rnd.choice(["А", "П", "А", "П", "A"])
            accounts.append((day, last, rk, f"30102643{rk:012d}", ctype, 1, "643"))
            day = last + dt.timedelta(days=rnd.choice([1, 1, 2, 3]))
        if rnd.random() < 0.7:
            snaps.append((START - dt.timedelta(days=1), rk, 1, rnd.choice([D("10.5"), None, D("-3")])))
    for _ in range(40):
        day = START + dt.timedelta(days=rnd.randint(0, (END - START).days))
        a, b = rnd.randint(1, 10), rnd.randint(1, 10)
        amt = rnd.choice([D("1.25"), D("7"), None, D("-2.5")])
        postings.append((day, a, b, amt, amt))
    return accounts, postings, snaps


def test_range_equals_loop(spark):
    for seed in range(3):
        accounts, postings, snaps = _history(seed)
        acc = spark.createDataFrame(accounts, S.MD_ACCOUNT_D)
        post = spark.createDataFrame(postings, S.FT_POSTING_F)
        snap = spark.createDataFrame(snaps, S.FT_BALANCE_F)
        rates = spark.createDataFrame([], S.MD_EXCHANGE_RATE_D)
        seed_rows = B.opening_balances(snap, rates, START - dt.timedelta(days=1))
        raw = T.turnover_amounts(post, START, END)
        ranged, quarantine = B.balance_range(acc, seed_rows.select("account_rk", "balance_out"), raw, snap, rates, START, END)
        assert quarantine.count() == 0
        got = sorted((r.on_date, r.account_rk, r.balance_out) for r in ranged.collect())

        tv = T.turnover(post, snap, rates, START, END).collect()
        tv_rows = spark.createDataFrame(tv, S.DM_ACCOUNT_TURNOVER_F)
        prior = [tuple(r) for r in seed_rows.collect()]
        loop = []
        day = START
        while day <= END:
            prior_df = spark.createDataFrame(prior, S.DM_ACCOUNT_BALANCE_F)
            rows = [tuple(r) for r in B.balance_day(acc, prior_df, tv_rows, snap, rates, day).collect()]
            loop += rows
            prior = rows
            day += dt.timedelta(days=1)
        want = sorted((r[0], r[1], r[2]) for r in loop)
        assert got == want
