"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.texts import saved


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours to the least of them: its larger neighbours, or itself and the smaller ones."""
    if larger:
        links = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")).select("link.*")
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = links.where("b > a") if larger else links
    ends = F.array("b") if larger else F.array("a", "b")
    tied = near.join(least, "a").select(F.explode(ends).alias("a"), F.col("m").alias("b"))
    return tied.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(a, b) for every linked node but the least of its component, which is ``b``.

    ``links`` has integer columns a and b.  Every step keeps the components and
    brings nodes nearer to their least one, so the number of steps grows with
    the logarithm of the longest chain.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        links = saved(_star(saved(_star(links, larger=True)), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now


def component_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, n, component_id): the smallest id of each row's component.

    ``members`` has (id, n, class) rows, of which those with n = 0 are alone,
    and ``roots`` is the result of ``components`` over classes.  A null id never
    names a component that has another.
    """
    classes = members.where("n > 0").groupBy("class").agg(F.min("id").alias("least"))
    rooted = saved(classes.join(roots.select(F.col("a").alias("class"), F.col("b").alias("root")), "class", "left").withColumn("root", F.coalesce("root", "class")))
    named = rooted.select("class", "root").join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root").select("class", "component")
    return members.join(named, "class", "left").select("id", "n", F.coalesce("component", "id").alias("component_id"))
