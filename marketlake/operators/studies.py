"""Studies that set prices against company attributes and news.

Rows are matched in time by one pass over each ticker's bars and events in
order of their dates, so the work grows with their sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _change(base: str, end: str) -> Column:
    """Relative change between two (close, currency) structs; null if one is missing, the base is 0 or currencies differ."""
    same = F.col(f"{base}.currency").eqNullSafe(F.col(f"{end}.currency"))
    usable = F.col(base).isNotNull() & F.col(end).isNotNull() & same & (F.col(f"{base}.close") != 0)
    return F.when(usable, F.try_divide(F.col(f"{end}.close"), F.col(f"{base}.close")) - 1)


def _bars(prices: DataFrame) -> DataFrame:
    return prices.select("ticker", "date", F.struct(F.col("close").cast("double").alias("close"), "currency").alias("bar"))


def _returns(prices: DataFrame) -> DataFrame:
    """(ticker, date, at, bar, change) of every bar: its change since the ticker's bar before, whose day is ``at``."""
    by_day = Window.partitionBy("ticker").orderBy("date")
    placed = _bars(prices).select("ticker", "date", F.lag("date").over(by_day).alias("at"), F.lag("bar").over(by_day).alias("before"), "bar")
    return placed.select("ticker", "date", "at", "bar", _change("before", "bar").alias("change"))


def _weighted_returns(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Returns with the sector, currency and weight that the company's version had on the day of the bar before."""
    version = F.struct("sector", F.col("currency"), F.col("marketCap").cast("double").alias("weight"), "valid_to").alias("version")
    versions = companies.select("ticker", F.col("valid_from").alias("at"), version)
    upto = Window.partitionBy("ticker").orderBy("at", F.col("version").isNull())
    returns = _returns(prices).where("change is not null")
    held = returns.unionByName(versions, allowMissingColumns=True).withColumn("version", F.last("version", ignorenulls=True).over(upto))
    counted = held.where("change is not null and version.weight > 0 and (version.valid_to is null or at < version.valid_to)")
    return counted.select("ticker", "date", F.col("bar.currency").alias("quoted"), "change", "version.sector", "version.currency", "version.weight")


def _daily(weighted: DataFrame) -> DataFrame:
    mean = F.sum(F.col("change") * F.col("weight")) / F.sum("weight")
    return weighted.groupBy("date", "sector", "currency").agg(F.count("*").alias("members"), mean.alias("ret"))


def sector_index(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily return and level (100 at the start) of each sector and currency.

    A bar's return counts with the market cap that the company's version had
    on the day of the bar before; bars without such a version are left out.
    """
    so_far = Window.partitionBy("sector", "currency").orderBy("date")
    return _daily(_weighted_returns(prices, companies)).withColumn("level", 100 * F.product(1 + F.col("ret")).over(so_far))


def price_risk(prices: DataFrame, companies: DataFrame, days: int = 252) -> DataFrame:
    """Volatility, largest fall from a peak and sensitivity to the sector's index, per ticker, currency and year.

    Volatility is scaled to a year of ``days`` trading days.  It and beta need two
    returns; the fall is null if a close is 0 or less.
    """
    keys = ["ticker", "currency", "year"]
    bars = _returns(prices).select("ticker", F.col("bar.currency").alias("currency"), F.year("date").alias("year"), "date", F.col("bar.close").alias("close"), "change")
    peak = F.max("close").over(Window.partitionBy(*keys).orderBy("date"))
    own = bars.withColumn("fall", 1 - F.try_divide(F.col("close"), peak)).groupBy(*keys).agg(
        F.count("*").alias("bars"), (F.stddev_samp("change") * F.sqrt(F.lit(float(days)))).alias("volatility"), F.when(F.min("close") > 0, F.max("fall")).alias("max_drawdown"))
    weighted = _weighted_returns(prices, companies)
    index = _daily(weighted).select(F.col("date").alias("day"), F.col("sector").alias("of"), F.col("currency").alias("in"), "ret")
    same = (F.col("date") == F.col("day")) & F.col("sector").eqNullSafe(F.col("of")) & F.col("currency").eqNullSafe(F.col("in"))
    beta = F.try_divide(F.covar_samp("change", "ret"), F.var_samp("ret"))
    betas = weighted.join(index, same).groupBy(F.col("ticker").alias("t"), F.col("quoted").alias("c"), F.year("date").alias("y")).agg(beta.alias("beta"))
    matched = (F.col("ticker") == F.col("t")) & F.col("currency").eqNullSafe(F.col("c")) & (F.col("year") == F.col("y"))
    return own.join(betas, matched, "left").select(*keys, "bars", "volatility", "max_drawdown", "beta")


def news_reaction(prices: DataFrame, articles: DataFrame) -> DataFrame:
    """Mean return over one and five bars after tagged news, per company and impact.

    Several articles of one company, day and impact are one event.  Its base
    is the last bar before that day.
    """
    by_day = Window.partitionBy("ticker").orderBy("date")
    bars = _bars(prices).select("ticker", "date", F.struct(F.lag("bar").over(by_day).alias("base"), F.col("bar").alias("end_1"), F.lead("bar", 4).over(by_day).alias("end_5")).alias("next"))
    events = articles.select(F.explode(F.split("companies", ",")).alias("ticker"), F.to_date("pub_date").alias("date"), "impact")
    events = events.where("ticker <> '' and date is not null").distinct().withColumn("event", F.lit(True))
    # from the last day back, so that each event finds the first bar of its day or later
    back = Window.partitionBy("ticker").orderBy(F.col("date").desc(), F.col("event").isNotNull())
    back = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = bars.unionByName(events, allowMissingColumns=True).withColumn("next", F.last("next", ignorenulls=True).over(back)).where("event").select("ticker", "impact", "next.*")
    changes = F.array(*[F.struct(F.lit(h).alias("horizon"), _change("base", f"end_{h}").alias("change")) for h in (1, 5)])
    counted = placed.select("ticker", "impact", F.inline(changes)).where("change is not null")
    return counted.groupBy("ticker", "impact", "horizon").agg(
        F.count("*").alias("events"), F.avg("change").alias("mean_return"), F.avg((F.col("change") > 0).cast("double")).alias("up_share")
    )
