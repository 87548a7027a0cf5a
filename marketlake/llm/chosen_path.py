"""Near copies, found by a chosen-path similarity join.

Every distinct shingle set walks down a few trees.  At each node two of its
minwise tokens are chosen, the same for all sets there, and each of them leads
to a child node with the sets that share it.  Similar sets agree in most tokens,
so at every level a pair is far more likely to stay together than to part, and
independent trees make up for the rest.  With the constants below a pair at the
threshold of 85 percent meets in the end with a chance of 0.9999.

Branching ends where few sets are left, or where a child still holds most of its
parent, as among near copies of one text.  Such a crowd is dealt in blocks, with
a few of its sets in every block.  Within a block, parity sketches bound how
different two sets are, and a spanning forest of the sets that may be similar is
confirmed on whole sets.  Then the sets that are not linked with the largest part
of their node are compared with all its other sets, so no link is lost by size:
first each with the nearest one, which links most of them, then with all that are
still apart.  Sketches grow with their sets, because the whole sets of every pair
that they let through have to be sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import component_ids, components
from marketlake.llm.shingles import class_sets, shingle_sets, signatures
from marketlake.llm.texts import light, saved

#: Least similarity in percent.
SIMILARITY = 85

#: Independent trees, children that a set goes to from a node, and minwise tokens to choose from.
TREES, BRANCHES, TOKENS = 3, 2, 16

#: Sets that are compared at once, and sets of a larger node that stand in all its blocks.
BLOCK, SHARED = 2048, 16

#: Bits of a parity sketch: at least so many in all and for each member of the set, rounded up to a power of two.
SKETCH_BITS, MEMBER_BITS = 1024, 4

_MULTIPLIERS = np.random.default_rng(20240611).integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sketch(members: np.ndarray) -> bytes:
    """For each slot, the parity of the number of members in it."""
    bits = max(SKETCH_BITS, 1 << (MEMBER_BITS * len(members) - 1).bit_length()) if len(members) else SKETCH_BITS
    slots = (members & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=bits) & 1 == 1).tobytes()


def _described(docs: DataFrame) -> DataFrame:
    """(id, n, class, tokens, sketch) of every document: size and fingerprint of its set, minwise tokens and parity sketch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, members, begins in shingle_sets(batches):
            filled = np.flatnonzero(np.diff(begins))
            tokens = np.zeros((part.num_rows, TOKENS), np.int32)
            for k, factor in enumerate(_MULTIPLIERS if len(filled) else ()):
                least = np.minimum.reduceat(members * factor, begins[:-1][filled])
                tokens[filled, k] = (least >> np.uint64(16)).astype(np.uint32).view(np.int32)
            sketches = [_sketch(members[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, tokens.size + 1, TOKENS), pa.int32()), pa.array(tokens.ravel()))
            columns = [part.column("id"), pa.array(np.diff(begins)), pa.array(signatures(members, begins)), lists, pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "class", "tokens", "sketch"])

    return docs.mapInArrow(scan, "id long, n long, class long, tokens array<int>, sketch binary")


def _nodes(sets: DataFrame) -> DataFrame:
    """(node, class, blocks): the sets that stand together where branching ends."""
    child = lambda node, i: F.xxhash64(node, i, F.element_at("tokens", i + 1))
    first = [child(F.lit(0).cast("long"), F.lit(i)) for i in range(TREES * BRANCHES)]
    rows = sets.select("class", F.lit(2**62).alias("above"), F.explode(F.array(*first)).alias("node"))
    ends = []
    while True:
        nodes = saved(rows.groupBy("node").agg(F.count("*").alias("held"), F.bit_xor(F.xxhash64("class")).alias("same"), F.min("above").alias("above")).where("held > 1"))
        wide = (F.col("held") > BLOCK) & (2 * F.col("held") <= F.col("above"))
        # nodes that hold the same sets, as most nodes of near copies do, are compared once
        final = nodes.where(~wide).groupBy("same", "held").agg(F.min("node").alias("node"))
        ends.append(rows.join(final, "node").select("node", "class", F.ceil(F.col("held") / BLOCK).alias("blocks")))
        branching = nodes.where(wide).select("node", F.col("held").alias("above"))
        if branching.isEmpty():
            return reduce(DataFrame.union, ends)
        chosen = [TREES * BRANCHES + F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS - TREES * BRANCHES)).cast("int") for k in range(BRANCHES)]
        below = rows.select("node", "class").join(branching, "node").join(sets.select("class", "tokens"), "class")
        rows = saved(below.select("class", "above", F.explode(F.array_distinct(F.array(*[child(F.col("node"), i) for i in chosen]))).alias("node")))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The rows of each (node, i, j), which stand together; a group may run on over batches."""

    def columns(table: pa.Table) -> dict[str, np.ndarray]:
        return {c: table.column(c).to_numpy() for c in table.column_names} | {"bytes": pc.binary_length(table.column("sketch")).to_numpy()}

    def cut(table: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
        held = columns(table)
        new = np.zeros(table.num_rows, bool)
        for c in ("node", "i", "j"):
            new[1:] |= held[c][1:] != held[c][:-1]
        return held, np.concatenate(([0], np.flatnonzero(new), [table.num_rows]))

    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch])
        held, cuts = cut(table)
        for a, b in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield {c: x[a:b] for c, x in held.items()}
        rest = table.slice(cuts[-2]).to_batches()
    if rest:
        yield columns(pa.Table.from_batches(rest))


def _apart(own: bytes, sketches: np.ndarray) -> np.ndarray:
    """In how many slots each of the ``sketches``, which are of one length, differs from ``own``; a longer one is folded to the shorter."""
    one, many = np.frombuffer(own, np.uint64), np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    words = min(len(one), many.shape[1])
    folded = [np.bitwise_xor.reduce(x.reshape(-1, x.shape[1] // words, words), axis=1) if x.shape[1] > words else x for x in (one[None], many)]
    return np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1, dtype=np.int64)


def _near(group: dict[str, np.ndarray], i: int, others: np.ndarray, similarity: int) -> np.ndarray:
    """Those of the ``others`` whose sketch and size allow that they are similar to set i, the nearest first."""
    m = group["n"][i]
    others = others[100 * np.minimum(group["n"][others], m) >= similarity * np.maximum(group["n"][others], m)]
    sizes, lengths, apart = group["n"][others] + m, group["bytes"][others], np.zeros(len(others), np.int64)
    for length in np.unique(lengths):
        apart[lengths == length] = _apart(group["sketch"][i], group["sketch"][others[lengths == length]])
    # |x - y| + |y - x| <= (|x| + |y|) (100 - s) / (100 + s) for similar sets, and parity can only hide differences
    near = np.flatnonzero(apart * (100 + similarity) <= sizes * (100 - similarity))
    return others[near[np.argsort(apart[near] / sizes[near], kind="stable")]]


def _forest(group: dict[str, np.ndarray], similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """A spanning forest of the sets that may be similar: each set is asked once which of those not reached yet are near."""
    left = np.arange(len(group["class"]))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            i = waiting.pop()
            hits = _near(group, i, left, similarity)
            yield i, hits
            waiting += hits.tolist()
            left = np.setdiff1d(left, hits, assume_unique=True)


def _crossing(group: dict[str, np.ndarray], similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """All pairs of an asking and another set that may be similar and aren't connected yet."""
    others = np.flatnonzero(~group["asks"])
    for i in np.flatnonzero(group["asks"]):
        yield i, _near(group, i, others[group["label"][others] != group["label"][i]], similarity)


def _nearest(group: dict[str, np.ndarray], similarity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Of the pairs of ``_crossing``, the nearest one of each asking set."""
    for i, hits in _crossing(group, similarity):
        yield i, hits[:1]


def _pairs(dealt: DataFrame, sets: DataFrame, compare: Callable, similarity: int) -> DataFrame:
    """Distinct pairs (a, b) of classes that ``compare`` finds in the groups (node, i, j) of ``dealt``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            found = [(np.full(len(hits), group["class"][i]), group["class"][hits]) for i, hits in compare(group, similarity) if len(hits)]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    # in order of class, so that the same sets give the same pairs in every node that they share
    rows = dealt.join(sets.select("class", "n", "sketch"), "class").repartition("node", "i", "j").sortWithinPartitions("node", "i", "j", "class")
    return rows.mapInArrow(scan, "a long, b long").distinct()


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Deal the sets of a node to its blocks; some of them go to every block."""
    every = F.pmod(F.xxhash64("class", "node"), F.col("blocks") * BLOCK) < SHARED
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    blocks = F.when(every, all_blocks).otherwise(F.array(F.pmod(F.xxhash64("class"), "blocks")))
    return nodes.select("node", "class", F.lit(0).cast("long").alias("i"), F.explode(blocks).alias("j"))


def _unconnected(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Deal the sets of nodes with several components: those outside the node's largest one ask all its sets, block by block."""
    labelled = saved(nodes.join(labels, "class", "left").withColumn("label", F.coalesce("label", "class")))
    sizes = labelled.groupBy("node", "label").agg(F.count("*").alias("held"))
    main = sizes.groupBy("node").agg(F.max_by("label", F.struct("held", "label")).alias("main"), (F.sum("held") - F.max("held")).alias("others")).where("others > 0")
    rows = labelled.join(main.select("node", "main", F.ceil(F.col("others") / BLOCK).alias("asking")), "node")
    own, each = lambda c: F.array(F.pmod(F.xxhash64("class"), c)), lambda c: F.sequence(F.lit(0).cast("long"), F.col(c) - 1)
    deal = lambda part, i, j, asks: part.select("node", "class", "label", F.lit(asks).alias("asks"), F.explode(i).alias("i"), j.alias("js")).select("node", "class", "label", "asks", "i", F.explode("js").alias("j"))
    return deal(rows.where("label <> main"), own("asking"), each("blocks"), True).union(deal(rows, each("asking"), own("blocks"), False))


def _confirmed(pairs: DataFrame, docs: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sets = saved(class_sets(docs, members, wanted, lambda members: [(members.view(np.int64),)], "shingles array<long>"))
    own = lambda name: light(saved(pairs.select(F.col(name).alias("class")).distinct()))
    side = lambda name: sets.join(own(name), "class", "left_semi").select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    return saved(both.where(100 * F.col("shared") >= similarity * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b").distinct())


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Per document the size of its shingle set, its component (the smallest id reachable by links) and whether it stays.

    A set holds the distinct runs of five words, A-Z as a-z; a shorter text is
    one run.  Documents are linked when their sets overlap by at least
    ``similarity`` percent of their union, which is confirmed on whole sets.
    Null, empty and blank texts have an empty set and are linked with nothing.
    The document whose id names the component stays; a null id never names a
    component that has another, and such a row stays only if it is alone.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = saved(_described(rows))
    members = described.select("id", "n", "class")
    sets = saved(described.where("n > 0").select("class", "n", "tokens", "sketch").dropDuplicates(["class"]))
    nodes = saved(_nodes(sets))
    tried = saved(_pairs(_in_blocks(nodes), sets, _forest, similarity))
    roots = components(_confirmed(tried, rows, members, similarity))
    for compare in (_nearest, _crossing):
        labels = roots.select(F.col("a").alias("class"), F.col("b").alias("label"))
        more = saved(_pairs(_unconnected(nodes, labels), sets, compare, similarity).join(tried, ["a", "b"], "left_anti"))
        if not more.isEmpty():
            roots = components(roots.union(_confirmed(more, rows, members, similarity)))
            tried = tried.union(more)
    found = component_ids(members, roots)
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
