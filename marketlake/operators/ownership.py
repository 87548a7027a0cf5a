"""Ownership graph: entities and the stakes between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_hop(stakes: DataFrame, entities: DataFrame) -> DataFrame:
    """Direct stakes held by and held in every entity, with the other party's attributes."""
    ent = entities.select(F.col("id").alias("other_id"), F.col("name").alias("other_name"),
                          F.col("type").alias("other_type"), F.col("ticker").alias("other_ticker"))
    holds = stakes.select(F.col("from_id").alias("entity_id"), F.lit("holds").alias("direction"), F.col("to_id").alias("other_id"),
                          "stake", "label", "since")
    owned = stakes.select(F.col("to_id").alias("entity_id"), F.lit("owned_by").alias("direction"), F.col("from_id").alias("other_id"),
                          "stake", "label", "since")
    return holds.unionByName(owned).join(ent, "other_id", "left").select(
        "entity_id", "direction", "other_id", "other_name", "other_type", "other_ticker", "stake", "label", "since")


def effective_stakes(stakes: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Effective percentage each entity holds in each other entity: the sum
    over all simple directed paths of the product of stakes, with the
    shortest path length.

    Paths grow one hop per round by an equi-join on the path's end; a path
    never revisits an entity, so the rounds end after at most one per entity.
    Each round's frontier is checkpointed to cut the plan's lineage.
    """
    edges = (
        stakes.where(F.col("stake").isNotNull() & (F.col("from_id") != F.col("to_id")))
        .groupBy("from_id", "to_id").agg(F.sum("stake").alias("stake"))
        .select(F.col("from_id").alias("src"), F.col("to_id").alias("dst"), (F.col("stake") / 100.0).alias("w"))
    ).checkpoint(eager=True)
    frontier = edges.select(
        F.col("src").alias("owner_id"), F.col("dst").alias("end"), F.array("src", "dst").alias("visited"),
        F.col("w").alias("product"), F.lit(1).alias("hops"),
    )
    found = [frontier.select("owner_id", F.col("end").alias("owned_id"), "product", "hops")]
    hop = 1
    while max_hops is None or hop < max_hops:
        step = frontier.join(edges, frontier["end"] == edges["src"]).where(~F.array_contains(F.col("visited"), F.col("dst")))
        frontier = step.select(
            "owner_id", F.col("dst").alias("end"), F.array_append("visited", F.col("dst")).alias("visited"),
            (F.col("product") * F.col("w")).alias("product"), (F.col("hops") + 1).alias("hops"),
        ).checkpoint(eager=True)
        if frontier.isEmpty():
            break
        found.append(frontier.select("owner_id", F.col("end").alias("owned_id"), "product", "hops"))
        hop += 1
    paths = found[0]
    for f in found[1:]:
        paths = paths.unionByName(f)
    return paths.where(F.col("owner_id") != F.col("owned_id")).groupBy("owner_id", "owned_id").agg(
        (F.sum("product") * 100).alias("effective_pct"), F.min("hops").cast("int").alias("min_hops"))
