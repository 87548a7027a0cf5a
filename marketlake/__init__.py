"""marketlake: a PySpark library for market-intelligence data.

It turns landed price bars, company snapshots, macro indicators, news
articles, feed payloads and extracted filing statements into a cleaned
silver layer and a gold star schema, and answers analytical questions over
every ticker at once.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own relational operators; the ``plans`` package
wires them to table locations.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
