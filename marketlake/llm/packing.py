"""Packing documents into training sequences of several permitted lengths.

Variable-capacity best fit: pieces of documents, largest first, go to the open
bin that they fill best.  If none has room, a bin opens at the length that
costs least for each word it can expect to hold.  In the end every bin shrinks
to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.texts import saved, with_word_count

#: Permitted sequence lengths, in words.
CAPACITIES = (512, 1024, 2048, 4096, 8192)

#: Pieces that one task packs together; each such group leaves a few bins partly filled.
GROUP_PIECES = 10_000

PLACED = "bin long, slot long, capacity long, id long, piece long, start long, size long"


def sequence_cost(capacity: int) -> float:
    """Relative cost of one training sequence: a fixed part, its words, and attention over pairs of words."""
    return 32 + capacity * (1 + capacity / 65536)


def best_fit(sizes: list[int], capacities: tuple[int, ...] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> tuple[list[int], list[int]]:
    """Bin of each size, and the final capacity of each bin.

    ``sizes`` are positive and at most the largest capacity.  A new bin's
    length has the least cost for each word of this piece and of the pieces
    yet to come that could fill it.
    """
    options = sorted(capacities)
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    left, bins, free, used = sum(sizes), [0] * len(sizes), [], []
    for i in order:
        size = sizes[i]
        at = bisect_left(free, (size, -1))
        if at < len(free):
            room, b = free.pop(at)
        else:
            b = len(used)
            room = min((c for c in options if c >= size), key=lambda c: (cost(c) / min(c, left), c))
            used.append(0)
        bins[i], left = b, left - size
        used[b] += size
        if room > size:
            insort(free, (room - size, b))
    return bins, [next(c for c in options if c >= n) for n in used]


def pieces(sizes: DataFrame, longest: int) -> DataFrame:
    """Cut (id, size) rows into pieces (id, piece, start, size) of at most ``longest`` words; size 0 has none."""
    each = F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / longest))).alias("piece")
    cut = sizes.where("size > 0").select("id", F.col("size").alias("total"), each)
    start = F.col("piece") * longest
    return cut.select("id", F.col("piece").cast("long").alias("piece"), start.cast("long").alias("start"), F.least(F.lit(longest), F.col("total") - start).cast("long").alias("size"))


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacities: tuple[int, ...] = CAPACITIES, cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Where every word of ``docs`` goes: one row per piece of a document.

    ``bin`` names the sequence and ``capacity`` its length; the piece takes
    words ``start`` to ``start + size`` of its document and stands in the
    sequence from word ``slot`` on.  A document longer than the longest
    permitted length is cut there.  Texts without words have no row; repeated
    rows are packed each time, and a null id is kept.  Groups of pieces are
    dealt at random, and their number follows the data, so each is packed in
    one task's memory whatever the sizes and ids are.
    """
    sizes = with_word_count(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), ["id"])
    parts = saved(pieces(sizes, max(capacities)).withColumn("deal", F.monotonically_increasing_id()))
    groups = max(1, -(-parts.count() // GROUP_PIECES))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id", "piece", "deal"], ascending=[False, True, True, True])
        bins, lengths = best_fit(rows["size"].tolist(), capacities, cost)
        rows = rows.assign(bin=bins, capacity=[lengths[b] for b in bins])
        rows["slot"] = rows.groupby("bin")["size"].cumsum() - rows["size"]
        rows["bin"] += int(key[0]) << 32
        return rows[["bin", "slot", "capacity", "id", "piece", "start", "size"]].astype({"id": "Int64"})

    dealt = parts.withColumn("group", F.pmod(F.xxhash64("deal"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(place, PLACED).withColumnRenamed("id", id_col)
