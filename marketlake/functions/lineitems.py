"""Classification of income-flow line items by bilingual substrings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substring patterns of each line-item kind, tested in this order on the
# lower-cased label; the first kind with a hit wins, otherwise "subtotal".
LINE_ITEM_PATTERNS: list[tuple[str, list[str]]] = [
    ("other", ["прочие расходы", "other cost", "other exp"]),
    (
        "cost",
        [
            "расход", "затрат", "себестоим", "убыток", "страхован", "амортизац", "износ", "аренд",
            "персонал", "топливо", "ремонт", "аэропорт", "инженерно", "обслужив", "реализаци",
            "информацион", "консультац", "имуществ", "обесценени", "курсов",
            "cost", "expense", "deprec", "amort",
        ],
    ),
    ("profit", ["прибыль", "profit", "ebitda", "маржа"]),
    ("income", ["выручка", "доход", "поступлен", "revenue", "income", "proceeds"]),
]

# Label of the merged link that collects small outflows to sinks.
OTHER_EXPENSES_LABEL = "Прочие расходы"

# Labels that mark the net-profit node of an income-flow graph (lower-case substrings).
NET_PROFIT_PATTERNS = ["прибыль за год", "чистая прибыл", "profit for the year", "net income", "net profit"]


def _any_contains(text: Column, needles: list[str]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return cond


def classify_line_item(label) -> Column:
    """Kind of a line item: other, cost, profit, income or subtotal."""
    low = F.lower(F.col(label) if isinstance(label, str) else label)
    expr = None
    for kind, pats in LINE_ITEM_PATTERNS:
        cond = _any_contains(low, pats)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("subtotal"))


def is_net_profit_label(label) -> Column:
    low = F.lower(F.col(label) if isinstance(label, str) else label)
    return _any_contains(low, NET_PROFIT_PATTERNS)
