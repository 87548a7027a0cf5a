"""Map assets and live positions: GeoJSON layers, flights and vessels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import jsonvalues as J
from marketlake.functions.text import title_case_words
from marketlake.operators.common import top_k_per_key
from marketlake.operators.feeds import of_kind

# Property holding each layer's size figure.
LAYER_SIZE_PROPERTY = {"mines": "production_tpa", "oil_fields": "capacity_bpd", "ports": "annual_tonnage_mt", "rail": "connections"}
# Step thresholds of each layer's size classes (lower bounds inclusive) and
# the size assumed when a feature states none.
SIZE_THRESHOLDS = {
    "mines": ([4000.0, 15000.0, 1000000.0], 1000.0),
    "oil_fields": ([150000.0, 450000.0], 80000.0),
    "rail": ([11.0, 21.0], 10.0),
    "ports": ([8000000.0, 18000000.0], 5000000.0),
}
# Regional box of the flight map: latitude and longitude bounds.
REGION_BOX = {"lat": (40.0, 56.0), "lon": (48.0, 88.0)}
FEET_TO_METRES = 0.3048
EMERGENCY_SQUAWKS = ["7500", "7600", "7700"]


def read_features(layers: DataFrame) -> DataFrame:
    """One row per GeoJSON feature: id, name, ticker, geometry type, point
    location or line path, and the layer's size figure."""
    v = J.parse(F.col("body"))
    df = layers.select("layer", F.explode(J.items(v, "$.features")).alias("f"))
    gtype = J.text(F.col("f"), "$.geometry.type")
    size = None
    for layer, prop in LAYER_SIZE_PROPERTY.items():
        num = J.number(F.col("f"), f"$.properties.{prop}")
        size = F.when(F.col("layer") == layer, num) if size is None else size.when(F.col("layer") == layer, num)
    return df.select(
        "layer", J.text(F.col("f"), "$.properties.id").alias("feature_id"), J.text(F.col("f"), "$.properties.name").alias("name"),
        J.text(F.col("f"), "$.properties.ticker").alias("ticker"), gtype.alias("geometry_type"),
        F.when(gtype == "Point", J.number(F.col("f"), "$.geometry.coordinates[0]")).alias("lon"),
        F.when(gtype == "Point", J.number(F.col("f"), "$.geometry.coordinates[1]")).alias("lat"),
        F.when(gtype == "LineString", F.try_variant_get(F.col("f"), "$.geometry.coordinates", "array<array<double>>")).alias("path"),
        size.alias("size"),
    )


def asset_size_class(features: DataFrame) -> DataFrame:
    """Number of the layer's thresholds at or below the size (or its default)."""
    used = None
    cls = None
    for layer, (steps, default) in SIZE_THRESHOLDS.items():
        u = F.coalesce(F.col("size"), F.lit(default))
        c = F.size(F.filter(F.array(*[F.lit(s) for s in steps]), lambda t: t <= u))
        used = F.when(F.col("layer") == layer, u) if used is None else used.when(F.col("layer") == layer, u)
        cls = F.when(F.col("layer") == layer, c) if cls is None else cls.when(F.col("layer") == layer, c)
    return features.select("layer", "feature_id", used.alias("size_used"), cls.cast("int").alias("size_class"))


def flight_states(payloads: DataFrame) -> DataFrame:
    """Positional state arrays as typed positions; both coordinates must be numbers."""
    v = J.parse(F.col("body"))
    df = of_kind(payloads, "flight_states").select("seq", F.posexplode(J.items(v, "$.states")).alias("pos", "s"))

    def el(i: int) -> Column:
        return J.field(F.col("s"), f"$[{i}]")

    out = df.select(
        "seq", F.col("pos").cast("int").alias("pos"), J.text(el(0)).alias("id"), F.trim(J.text(el(1))).alias("callsign"),
        J.number(el(5)).alias("lon"), J.number(el(6)).alias("lat"), J.number(el(7)).alias("altitude"),
        J.number(el(9)).alias("speed"), J.number(el(10)).alias("heading"),
    )
    return out.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def airborne_flights(payloads: DataFrame) -> DataFrame:
    """Aircraft inside the regional box with a numeric altitude, in metres,
    with the aircraft name title-cased."""
    v = J.parse(F.col("body"))
    df = of_kind(payloads, "aircraft").select("seq", F.posexplode(J.items(v, "$.ac")).alias("pos", "a"))
    a = F.col("a")
    out = df.select(
        "seq", F.col("pos").cast("int").alias("pos"), J.text(a, "$.hex").alias("hex"),
        F.regexp_replace(J.text(a, "$.flight"), r"^\s+|\s+$", "").alias("callsign"),
        J.number(a, "$.lat").alias("lat"), J.number(a, "$.lon").alias("lon"), J.number(a, "$.alt_baro").alias("_alt"),
        J.number(a, "$.gs").alias("gs"), J.number(a, "$.track").alias("track"), J.number(a, "$.baro_rate").alias("baro_rate"),
        J.number(a, "$.seen_pos").alias("seen_pos"), J.text(a, "$.squawk").alias("squawk"), title_case_words(J.text(a, "$.desc")).alias("name"),
    )
    (lat0, lat1), (lon0, lon1) = REGION_BOX["lat"], REGION_BOX["lon"]
    out = out.where(F.col("lat").between(lat0, lat1) & F.col("lon").between(lon0, lon1) & F.col("_alt").isNotNull())
    return out.select("seq", "pos", "hex", "callsign", "lat", "lon",
                      F.floor(F.col("_alt") * FEET_TO_METRES + 0.5).cast("bigint").alias("alt_m"),
                      "gs", "track", "baro_rate", "seen_pos", "squawk", "name")


def _truthy(x: Column) -> Column:
    t = J.json_type(x)
    return (
        F.when(x.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(t.rlike(J.NUMERIC_TYPES), F.try_variant_get(x, "$", "double") != 0)
        .when(t == "STRING", F.try_variant_get(x, "$", "string") != "")
        .otherwise(F.lit(True))
    )


def _first_truthy(item: Column, names: list[str], as_type: str) -> Column:
    expr = None
    for n in names:
        x = J.field(item, f"$.{n}")
        val = F.try_variant_get(x, "$", as_type)
        expr = F.when(_truthy(x), val) if expr is None else expr.when(_truthy(x), val)
    return expr


def vessel_positions(payloads: DataFrame) -> DataFrame:
    """Vessel lists (bare, or under ``vessels``) with alternative field names;
    each field takes its first truthy alias, so a zero coordinate drops the vessel."""
    v = J.parse(F.col("body"))
    lst = F.when(J.is_array(v), J.items(v, "$")).otherwise(J.items(v, "$.vessels"))
    df = of_kind(payloads, "vessels").select("seq", F.posexplode(lst).alias("pos", "e"))
    e = F.col("e")
    out = df.select(
        "seq", F.col("pos").cast("int").alias("pos"), F.try_variant_get(e, "$.mmsi", "bigint").alias("mmsi"),
        _first_truthy(e, ["name", "shipname"], "string").alias("name"), _first_truthy(e, ["lat", "latitude"], "double").alias("lat"),
        _first_truthy(e, ["lon", "longitude"], "double").alias("lon"), _first_truthy(e, ["speed", "sog"], "double").alias("speed"),
        _first_truthy(e, ["heading", "cog"], "double").alias("heading"),
    )
    return out.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


# Airlines by callsign prefix (ICAO three-letter or two-letter), and callsign
# prefixes that belong to a listed company.  Invented defaults; pass real tables.
DEFAULT_AIRLINES = {"KCX": "Kazcargo Express", "AQB": "Aqbota Air", "TSK": "Tasqyn Airways", "ZZ": "Private"}
DEFAULT_TICKER_PREFIXES = {"KC": "BRKA"}


def enrich_flights(flights: DataFrame, airlines: DataFrame | None = None, ticker_prefixes: dict[str, str] | None = None) -> DataFrame:
    """Airline by 3-letter then 2-letter callsign prefix, emergency squawk,
    liveness (seen within 60 s), age band (15 / 90 / 3600 s), climb state
    (beyond +/-200 ft/min) and a linked ticker by callsign prefix."""
    spark = flights.sparkSession
    if airlines is None:
        airlines = spark.createDataFrame(sorted(DEFAULT_AIRLINES.items()), "prefix string, airline string")
    prefixes = ticker_prefixes if ticker_prefixes is not None else DEFAULT_TICKER_PREFIXES
    al = airlines.select("prefix", "airline")
    cs = F.upper(F.col("callsign"))
    df = flights.withColumn("_p3", F.substring(cs, 1, 3)).withColumn("_p2", F.substring(cs, 1, 2))
    df = df.join(al.select(F.col("prefix").alias("_p3"), F.col("airline").alias("_a3")), "_p3", "left")
    df = df.join(al.select(F.col("prefix").alias("_p2"), F.col("airline").alias("_a2")), "_p2", "left")
    ticker = None
    for p, t in prefixes.items():
        ticker = F.when(cs.startswith(p), F.lit(t)) if ticker is None else ticker.when(cs.startswith(p), F.lit(t))
    seen = F.col("seen_pos")
    return df.select(
        *flights.columns, F.coalesce("_a3", "_a2").alias("airline"), F.coalesce(F.col("squawk").isin(EMERGENCY_SQUAWKS), F.lit(False)).alias("emergency"),
        (seen < 60).alias("live"),
        F.when(seen.isNull(), None).when(seen < 15, "fresh").when(seen < 90, "recent").when(seen < 3600, "stale").otherwise("lost").alias("age_band"),
        F.when(F.col("baro_rate") > 200, "climbing").when(F.col("baro_rate") < -200, "descending").otherwise("level").alias("vertical"),
        (ticker if ticker is not None else F.lit(None).cast("string")).alias("ticker"),
    )


def to_features(positions: DataFrame, lon: str = "lon", lat: str = "lat") -> Column:
    """A GeoJSON Point feature per row, every column as a property (nulls kept)."""
    props = F.struct(*[F.col(c) for c in positions.columns])
    feat = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates")).alias("geometry"),
        props.alias("properties"),
    )
    return F.to_json(feat, {"ignoreNullFields": "false"})


def asset_news(features: DataFrame, companies: DataFrame, gold: DataFrame, k: int = 5) -> DataFrame:
    """For each asset linked to a ticker: its company name and the ticker's
    ``k`` newest tagged articles (one row per rank; a row of nulls when none)."""
    from marketlake.operators.news import tagged_companies

    assets = features.where(F.col("ticker").isNotNull()).select("layer", "feature_id", "ticker")
    arts = gold.select("article_id", "title", "pub_date", "run_date", "companies").join(tagged_companies(gold, assets), "companies").drop("companies")
    arts = arts.dropDuplicates(["ticker", "article_id", "run_date"])
    top = top_k_per_key(arts, ["ticker"], [F.col("pub_date").desc_nulls_last(), F.col("article_id"), F.col("run_date")], k)
    names = companies.select("ticker", F.col("shortName").alias("company_name"))
    return assets.join(names, "ticker", "left").join(top, "ticker", "left").select(
        "layer", "feature_id", "ticker", "company_name", F.col("rank").cast("int"), "article_id", "title", "pub_date")
