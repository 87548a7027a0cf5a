"""Type-2 company dimension: one-pass rebuild and date-by-date merges agree."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import companies
from marketlake.sources import schemas

D = dt.date


def snaps(spark, rows):
    # Cleaned snapshot rows made up for the test: (ticker, sector, marketCap, run_date).
    full = [(t, f"{t} plc", s, "ind", "KZ", m, "KZT", d) for t, s, m, d in rows]
    return spark.createDataFrame(full, schemas.SILVER_COMPANIES)


ROWS = [
    ("AAAA", "banking", 10, D(2025, 1, 1)), ("AAAA", "banking", 10, D(2025, 1, 2)),
    ("AAAA", "banking", 11, D(2025, 1, 3)), ("AAAA", "mining", 11, D(2025, 1, 5)),
    ("BBBB", None, 5, D(2025, 1, 2)), ("BBBB", "oil", 5, D(2025, 1, 3)),
    ("CCCC", "retail", 7, D(2025, 1, 1)),
]


def test_rebuild_versions(spark):
    dim = companies.scd2_history(snaps(spark, ROWS)).collect()
    a = sorted((r.valid_from, r.valid_to, r.is_current) for r in dim if r.ticker == "AAAA")
    assert a == [(D(2025, 1, 1), D(2025, 1, 3), False), (D(2025, 1, 3), D(2025, 1, 5), False), (D(2025, 1, 5), D(9999, 12, 31), True)]
    assert sum(1 for r in dim if r.ticker == "BBBB") == 2
    assert len({r.company_key for r in dim}) == len(dim)


def test_daily_merges_equal_rebuild(spark):
    s = snaps(spark, ROWS)
    dim = spark.createDataFrame([], schemas.DIM_COMPANY)
    for d in sorted({r[3] for r in ROWS}):
        merged = companies.merge_company_snapshots(dim, s.where(F.col("run_date") == d))
        dim = spark.createDataFrame(merged.collect(), schemas.DIM_COMPANY)
    rebuilt = companies.scd2_history(s)
    assert sorted(dim.collect()) == sorted(rebuilt.collect())
    again = companies.merge_company_snapshots(dim, s.where(F.col("run_date") == D(2025, 1, 5)))
    assert sorted(again.collect()) == sorted(dim.collect())


def test_batched_merge_equals_rebuild(spark):
    s = snaps(spark, ROWS)
    first = companies.merge_company_snapshots(spark.createDataFrame([], schemas.DIM_COMPANY), s.where(F.col("run_date") <= D(2025, 1, 2)))
    first = spark.createDataFrame(first.collect(), schemas.DIM_COMPANY)
    rest = companies.merge_company_snapshots(first, s.where(F.col("run_date") > D(2025, 1, 2)))
    assert sorted(rest.collect()) == sorted(companies.scd2_history(s).collect())


def test_listing_stubs(spark):
    s = snaps(spark, [("AAAA", "banking", 10, D(2025, 1, 1)), ("BBBB", "oil", 1, D(2025, 1, 2))])
    listed = spark.createDataFrame([("AAAA",), ("ZZZZ",)], "ticker string")
    out = companies.add_listing_stubs(s, listed).collect()
    stubs = sorted((r.ticker, r.run_date) for r in out if r.shortName is None)
    assert stubs == [("AAAA", D(2025, 1, 2)), ("ZZZZ", D(2025, 1, 1)), ("ZZZZ", D(2025, 1, 2))]


def test_current_and_changed_companies(spark):
    day, end = dt.date(2026, 1, 1), dt.date(9999, 12, 31)
    versions = [("A", "s", 1, False), ("A", "s", 2, True), ("B", None, 5, True), ("C", "s", 5, True), ("D", "s", None, True), ("E", "s", 5, False)]
    dim = spark.createDataFrame([(i, t, t, s, "i", "KZ", cap, "KZT", day, end, now) for i, (t, s, cap, now) in enumerate(versions)],
                                "company_key long, ticker string, shortName string, sector string, industry string, country string, marketCap long, currency string, valid_from date, valid_to date, is_current boolean")
    assert sorted((r.company_key, r.ticker, r.marketCap) for r in companies.current_companies(dim).collect()) == [(1, "A", 2), (2, "B", 5), (3, "C", 5), (4, "D", None)]
    # A is as its current version, B gets a sector, C loses its value, D stays without one, E has no current version and F is new.
    snapshot = [("A", "s", 2), ("B", "s", 5), ("C", "s", None), ("D", "s", None), ("E", "s", 6), ("F", "s", 1)]
    rows = spark.createDataFrame([(t, t, s, "i", "KZ", cap, "KZT") for t, s, cap in snapshot], "ticker string, shortName string, sector string, industry string, country string, marketCap long, currency string")
    assert {r.ticker for r in companies.changed_keys(dim, rows).collect()} == {"B", "C"}
