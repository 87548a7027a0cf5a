"""Map and position jobs, and the ownership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import companies, geo, ownership
from marketlake.plans import layers


def map_features_read(spark: SparkSession, root: str) -> DataFrame:
    return geo.read_features(layers.raw(spark, root, "map_layers"))


def asset_size_class(spark: SparkSession, root: str) -> DataFrame:
    return geo.asset_size_class(map_features_read(spark, root))


def flight_states_parse(spark: SparkSession, root: str) -> DataFrame:
    return geo.flight_states(layers.raw(spark, root, "feed_payloads"))


def airborne_flights(spark: SparkSession, root: str) -> DataFrame:
    return geo.airborne_flights(layers.raw(spark, root, "feed_payloads"))


def vessel_positions(spark: SparkSession, root: str) -> DataFrame:
    return geo.vessel_positions(layers.raw(spark, root, "feed_payloads"))


def flight_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return geo.enrich_flights(airborne_flights(spark, root))


def positions_to_geojson(spark: SparkSession, root: str) -> DataFrame:
    f = airborne_flights(spark, root)
    return f.select("seq", "pos", geo.to_features(f).alias("feature"))


def asset_news(spark: SparkSession, root: str) -> DataFrame:
    names = companies.current_companies(layers.company_dim(spark, root))
    return geo.asset_news(map_features_read(spark, root), names, layers.gold_news(spark, root))


def ownership_one_hop(spark: SparkSession, root: str) -> DataFrame:
    return ownership.one_hop(layers.raw(spark, root, "owner_stakes"), layers.raw(spark, root, "owner_entities"))


def ownership_effective_stakes(spark: SparkSession, root: str) -> DataFrame:
    return ownership.effective_stakes(layers.raw(spark, root, "owner_stakes"))
