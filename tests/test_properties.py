"""Property checks against plain-Python versions on generated rows: the
result does not depend on row order or repeats, and matches brute force."""

import datetime as dt
import math

import numpy as np

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import prices
from marketlake.sources import schemas

FEEDS = ["exchange", "global"]
TICKERS = ["AAAA", " aaaa", "BBBB", None, ""]
DATES = ["2026-01-05", "2026-01-06 00:00:00", "2026-01-07", "bad"]
RUNS = ["2026-01-08", "2026-01-09", "ALL"]

bar = st.tuples(st.sampled_from(FEEDS), st.sampled_from(TICKERS), st.sampled_from(DATES),
                st.one_of(st.none(), st.just(float("nan")), st.floats(1, 100, allow_nan=False)),
                st.sampled_from(RUNS))


def brute_silver(rows):
    best = {}
    for seq, (feed, ticker, date, close, run) in enumerate(rows):
        t = (ticker or "").strip().upper()
        d = date[:10]
        if not t or d == "bad" or close is None or math.isnan(close):
            continue
        run_d = None if run == "ALL" else run
        key = (t, d)
        rank = (run_d is not None, run_d or "", -FEEDS.index(feed), seq)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, close)
    return {k: v[1] for k, v in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bar, min_size=0, max_size=25), st.randoms(use_true_random=False))
def test_silver_prices_matches_brute_force_in_any_order(spark, rows, rnd):
    full = [(f, t, d, c, c, c, c, None, 1.0, None, None, r, i) for i, (f, t, d, c, r) in enumerate(rows)]
    shuffled = full[:]
    rnd.shuffle(shuffled)
    got = {(r.ticker, r.date.isoformat()): r.close for r in prices.silver_prices(spark.createDataFrame(shuffled + shuffled[:3], schemas.BARS_RAW)).collect()}
    want = brute_silver(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == float(np.float32(v))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.sets(st.integers(0, 30), max_size=15), st.lists(st.integers(0, 35), min_size=1, max_size=6))
def test_price_move_matches_brute_force(spark, bar_days, ask_days):
    base = dt.date(2026, 1, 1)
    rows = [("AAAA", base + dt.timedelta(d), float(d + 1)) for d in sorted(bar_days)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    from pyspark.sql import functions as F

    silver = df.select("date", "ticker", *[F.col("close").cast("float").alias(c) for c in ("open", "high", "low", "close")],
                       F.lit(1).cast("bigint").alias("volume"), F.lit("KZT").alias("currency"), F.col("date").alias("run_date"))
    facts = prices.fact_prices_new_rows(silver, spark.createDataFrame([], "date_key int, ticker string"), "2027-01-01")
    req = spark.createDataFrame([("AAAA", base + dt.timedelta(d)) for d in ask_days], "ticker string, date date")
    got = {r.date: (r.bar_date, r.prev_close, r.change_pct) for r in prices.price_move(facts, req).collect()}
    want = {}
    for d in set(ask_days):
        window = [b for b in sorted(bar_days) if d - 5 <= b <= d]
        if not window:
            continue
        close, prev = window[-1] + 1.0, (window[-2] + 1.0 if len(window) > 1 else None)
        x = None if prev is None else 100.0 * (close - prev) / prev
        chg = None if x is None else math.copysign(1, x) * math.floor(abs(x) * 100 + 0.5) / 100 + 0.0
        want[base + dt.timedelta(d)] = (base + dt.timedelta(window[-1]), prev, chg)
    assert got == want
