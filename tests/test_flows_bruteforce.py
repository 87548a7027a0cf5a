"""Income-flow collapse, totals and shares against a plain-Python computation
over every graph of the landed test answers."""

import math
from collections import defaultdict

from marketlake.functions.lineitems import LINE_ITEM_PATTERNS, NET_PROFIT_PATTERNS, OTHER_EXPENSES_LABEL
from marketlake.operators import flows
from marketlake.plans import filings
from tests.conftest import data_dir


def kind(label):
    low = label.lower()
    for k, pats in LINE_ITEM_PATTERNS:
        if any(p in low for p in pats):
            return k
    return "subtotal"


def collapse(links, share=0.06):
    sources = {s for s, _, _ in links}
    out_total = defaultdict(float)
    for s, _, v in links:
        out_total[s] += v
    small = [(s, t, v) for s, t, v in links if t not in sources and v < share * out_total[s]]
    n_small = defaultdict(int)
    for s, _, _ in small:
        n_small[s] += 1
    kept = [(s, t, v) for s, t, v in links if not ((s, t, v) in small and n_small[s] >= 2)]
    merged = defaultdict(float)
    for s, t, v in small:
        if n_small[s] >= 2:
            merged[s] += v
    return kept + [(s, OTHER_EXPENSES_LABEL, v) for s, v in merged.items()]


def totals(links, nodes):
    targets = {t for _, t, _ in links}
    revenue = sum(v for s, _, v in links if s not in targets)
    c = collapse(links)
    net_node = next((n for n in nodes if any(p in n.lower() for p in NET_PROFIT_PATTERNS)), None)
    net = None if net_node is None else sum(v for _, t, v in c if t == net_node)
    c_sources = {s for s, _, _ in c}
    costs = sum(v for _, t, v in c if t not in c_sources and kind(t) in ("cost", "other"))
    return revenue, net, costs


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))


def test_against_python(spark):
    g = filings.flow_graph(spark, data_dir("sf0.01")).cache()
    graphs = {(r.ticker, r.fiscal_year): ([(l.source, l.target, l.value) for l in r.links], r.nodes) for r in g.collect()}
    assert graphs
    got_c = defaultdict(list)
    for r in flows.collapse_minor_flows(g).collect():
        got_c[(r.ticker, r.fiscal_year)].append((r.source, r.target, round(r.value, 6)))
    for key, (links, _) in graphs.items():
        want = sorted((s, t, round(v, 6)) for s, t, v in collapse(links))
        assert sorted(got_c[key]) == want, key
    for r in flows.flow_totals(g).collect():
        rev, net, costs = totals(*graphs[(r.ticker, r.fiscal_year)])
        assert close(r.revenue, rev) and close(r.net_income, net) and close(r.costs, costs), r
    shares = flows.flow_shares(g).collect()
    assert {(r.ticker, r.fiscal_year) for r in shares} == set(graphs)
    values = defaultdict(list)
    for r in shares:
        assert r.kind == kind(r.label)
        revenue = totals(*graphs[(r.ticker, r.fiscal_year)])[0]
        assert close(r.share_pct, 100 * r.value / revenue if revenue else None)
        values[(r.ticker, r.fiscal_year)].append((r.element, r.source, r.target or "", round(r.value, 6)))
    for key, (links, _) in graphs.items():
        want, through = [], defaultdict(lambda: [0.0, 0.0])
        for s, t, v in collapse(links):
            want.append(("link", s, t, round(v, 6)))
            through[s][0] += v
            through[t][1] += v
        want += [("node", n, "", round(max(v), 6)) for n, v in through.items()]
        assert sorted(values[key]) == sorted(want), key
