"""Income-flow graphs: per ticker and fiscal year, weighted links between line items.

A graph is small (one model answer), so it is gathered into one row of
ordered arrays by a single shuffle, and everything else is computed from
those arrays with higher-order functions: no further joins or shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.lineitems import OTHER_EXPENSES_LABEL, classify_line_item, is_net_profit_label


GRAPH = ["ticker", "fiscal_year"]


def latest_flows(flows: DataFrame) -> DataFrame:
    """Flow rows of each report's newest extraction only."""
    newest = flows.groupBy("report_id").agg(F.max("extracted_at").alias("extracted_at"))
    return flows.join(newest, ["report_id", "extracted_at"], "left_semi")


def flow_graph(flows: DataFrame) -> DataFrame:
    """Links by value (ties by position), nodes in order of first appearance,
    and the currency and units of the first link."""
    ordered = F.sort_array(F.collect_list(F.struct(
        (-F.col("value")).alias("k"), F.col("pos").alias("p"), F.col("report_id").alias("r"),
        F.col("source_label").alias("source"), F.col("target_label").alias("target"), F.col("value").alias("value"),
        F.col("currency").alias("currency"), F.col("units").alias("units"),
    )))
    g = latest_flows(flows).groupBy(*GRAPH).agg(ordered.alias("l"))
    return g.select(
        *GRAPH,
        F.transform("l", lambda x: F.struct(x["source"].alias("source"), x["target"].alias("target"), x["value"].alias("value"))).alias("links"),
        F.array_distinct(F.flatten(F.transform("l", lambda x: F.array(x["source"], x["target"])))).alias("nodes"),
        F.col("l")[0]["currency"].alias("currency"), F.col("l")[0]["units"].alias("units"),
    )


def line_item_classes(flows: DataFrame) -> DataFrame:
    labels = flows.select(F.col("source_label").alias("label")).union(flows.select(F.col("target_label").alias("label"))).distinct()
    return labels.select("label", classify_line_item(F.col("label")).alias("kind"))


def _sum_values(links: Column) -> Column:
    return F.aggregate(links, F.lit(0.0), lambda acc, x: acc + x["value"])


def collapsed_links(links: Column, share: float = 0.06) -> Column:
    """The links of one graph after merging each source node's small links
    to sinks (below ``share`` of its outflow, at least two of them) into one
    link to the other-expenses node.  Works on the graph's own array, so
    collapsing needs no join or shuffle."""
    sources = F.array_distinct(F.transform(links, lambda x: x["source"]))

    def outflow(src):
        return _sum_values(F.filter(links, lambda x: x["source"] == src))

    def small(link):
        return ~F.array_contains(sources, link["target"]) & (link["value"] < F.lit(share) * outflow(link["source"]))

    def n_small(src):
        return F.size(F.filter(links, lambda x: (x["source"] == src) & small(x)))

    kept = F.filter(links, lambda x: ~(small(x) & (n_small(x["source"]) >= 2)))
    merged = F.transform(
        F.filter(sources, lambda src: n_small(src) >= 2),
        lambda src: F.struct(src.alias("source"), F.lit(OTHER_EXPENSES_LABEL).alias("target"),
                             _sum_values(F.filter(links, lambda x: (x["source"] == src) & small(x))).alias("value")),
    )
    plain = F.transform(kept, lambda x: F.struct(x["source"].alias("source"), x["target"].alias("target"), x["value"].alias("value")))
    return F.concat(plain, merged)


def collapse_minor_flows(graph: DataFrame, share: float = 0.06) -> DataFrame:
    """Per source node, links to sinks carrying less than ``share`` of its
    outflow merge into one link to the other-expenses node when there are at
    least two of them; every node's total outflow is unchanged."""
    return graph.select(*GRAPH, F.explode(collapsed_links(F.col("links"), share)).alias("l")).select(
        *GRAPH, "l.source", "l.target", "l.value")


def _revenue(links: Column) -> Column:
    """What leaves the nodes of one graph that nothing flows into."""
    targets = F.transform(links, lambda x: x["target"])
    return _sum_values(F.filter(links, lambda x: ~F.array_contains(targets, x["source"])))


def flow_totals(graph: DataFrame, share: float = 0.06) -> DataFrame:
    """Revenue, net income, costs, net margin and cost ratio per graph, each
    computed from the graph's own arrays."""
    links = F.col("links")
    c = F.col("collapsed")
    c_sources = F.transform(c, lambda x: x["source"])
    net_node = F.get(F.filter(F.col("nodes"), lambda n: is_net_profit_label(n)), 0)
    net_income = F.when(net_node.isNotNull(), _sum_values(F.filter(c, lambda x: x["target"] == net_node)))
    costs = _sum_values(F.filter(c, lambda x: ~F.array_contains(c_sources, x["target"]) & classify_line_item(x["target"]).isin("cost", "other")))
    base = graph.select(*GRAPH, "links", "nodes", collapsed_links(links, share).alias("collapsed"))
    out = base.select(*GRAPH, _revenue(links).alias("revenue"), net_income.alias("net_income"), costs.alias("costs"))
    rev = F.when(F.col("revenue") != 0, F.col("revenue"))
    return out.select(*GRAPH, "revenue", "net_income", "costs", (F.lit(100.0) * F.col("net_income") / rev).alias("net_margin"),
                      (F.lit(100.0) * F.col("costs") / rev).alias("cost_ratio"))


def flow_shares(graph: DataFrame, share: float = 0.06) -> DataFrame:
    """Each collapsed link and node as a percentage of its graph's revenue,
    with its line-item kind; a node's value is the larger of its inflow and outflow."""
    base = graph.select(*GRAPH, collapsed_links(F.col("links"), share).alias("c"), _revenue(F.col("links")).alias("revenue"))
    c = F.col("c")
    link_rows = F.transform(c, lambda x: F.struct(F.lit("link").alias("element"), x["source"].alias("source"), x["target"].alias("target"),
                                                  x["target"].alias("label"), x["value"].alias("value")))
    nodes = F.array_distinct(F.flatten(F.transform(c, lambda x: F.array(x["source"], x["target"]))))
    node_rows = F.transform(nodes, lambda n: F.struct(
        F.lit("node").alias("element"), n.alias("source"), F.lit(None).cast("string").alias("target"), n.alias("label"),
        F.greatest(_sum_values(F.filter(c, lambda x: x["source"] == n)), _sum_values(F.filter(c, lambda x: x["target"] == n))).alias("value")))
    rows = base.select(*GRAPH, "revenue", F.explode(F.concat(link_rows, node_rows)).alias("r")).select(*GRAPH, "revenue", "r.*")
    rev = F.when(F.col("revenue") != 0, F.col("revenue"))
    return rows.select(*GRAPH, "element", "source", "target", "label", "value",
                       (F.lit(100.0) * F.col("value") / rev).alias("share_pct"), classify_line_item(F.col("label")).alias("kind"))


def flow_years(flows: DataFrame) -> DataFrame:
    return flows.select(*GRAPH).distinct()
