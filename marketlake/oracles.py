"""Index of the reference SQL kept beside each job, keyed by job name."""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    from marketlake.plans import sql_feeds, sql_filings, sql_macro, sql_news, sql_prices, sql_refresh

    out: dict[str, str] = {}
    for mod in (sql_prices, sql_macro, sql_news, sql_filings, sql_feeds, sql_refresh):
        out.update(mod.ORACLES)
    return out
