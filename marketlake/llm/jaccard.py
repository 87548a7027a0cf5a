"""Documents whose word shingles overlap, by a vertically partitioned similarity join.

All shingles stand in one global order, the rare ones first.  A similar pair
shares a shingle among the first fifth of both sets, so only these go into
posting lists, which are built fragment by fragment of the order.  The place
that the first shared shingle has in a set bounds the overlap from above, so a
list keeps only members that can have a partner there.  Candidates
from the lists are then verified the same way: sets are cut into fragments,
each counts its part of a pair's overlap, and the parts are summed per pair.

Equal sets are one class from the start.  Within a posting list, parity sketches
bound the difference of two sets from below, which rules out nearly all pairs
that aren't similar.  Of the others, first a spanning forest is verified, then
every pair that still crosses two components: large groups of near copies are
found whole without listing all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import component_ids, components
from marketlake.llm.shingles import PART_BITS, SLOT_BITS, Frequencies, class_sets, shingle_sets, signatures, summed_parts
from marketlake.llm.texts import light, mixed, saved

#: Least similarity in percent.
SIMILARITY = 80

#: Fragments of the global order in which a pair's overlap is counted.
FRAGMENTS = 4

#: Bits of a parity sketch, members of a posting list that are compared at once.
SKETCH_BITS, BLOCK = 1024, 512

#: A shingle in at least so many more documents than usual has its postings sent row by row, not gathered by fragment.
FREQUENT = 100_000


def _classes(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(id, n, class) of every document, and how common the shingles of each slot of the order are.

    The class is a fingerprint of the shingle set, and n its size.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, names = Frequencies(), ["id", "n", "class", "part", "counts"]
        for part, members, begins in shingle_sets(batches):
            common.add(members)
            none = part.num_rows
            columns = [part.column("id"), pa.array(np.diff(begins)), pa.array(signatures(members, begins)), pa.nulls(none, pa.int32()), pa.nulls(none, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)
        parts = list(common.parts())
        nulls = [pa.nulls(len(parts), pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*nulls, pa.array([i for i, _ in parts], pa.int32()), pa.array([c for _, c in parts], pa.binary())], names)

    found = saved(docs.mapInArrow(scan, "id long, n long, class long, part int, counts binary"))
    parts = found.where("part is not null").select("part", "counts").repartition("part").mapInArrow(summed_parts, "part int, counts binary")
    levels = np.zeros(1 << SLOT_BITS, np.uint8)
    for row in parts.collect():  # one row for each part of the table, whose size is fixed
        levels[row["part"] << PART_BITS : (row["part"] + 1) << PART_BITS] = np.frombuffer(row["counts"], np.uint8)
    return found.where("part is null").select("id", "n", "class"), levels


def _least_overlap(n: np.ndarray, similarity: int) -> np.ndarray:
    """Shingles that a set of n shares at least with any similar one."""
    return -(-n * similarity // 100)


def _pair_overlap(n: np.ndarray, m: np.ndarray, similarity: int) -> np.ndarray:
    """Shingles that similar sets of n and m have in common at least."""
    return -(-(n + m) * similarity // (100 + similarity))


def _postings(docs: DataFrame, levels: np.ndarray, similarity: int, fragments: int) -> DataFrame:
    """(list, class, n, other): posting lists with two classes or more; a list of just two is one row with both.

    Lists with the same members have the same key, so they can be made distinct.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(levels)
    usual = 2.0 ** (float(np.median(levels[levels > 0])) / 4) if levels.any() else 1.0
    frequent = min(4 * np.log2(usual + FREQUENT), 255)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for _, members, begins in shingle_sets(batches):
            level = table.value[members >> np.uint64(64 - SLOT_BITS)].astype(np.uint64)
            order = (level << np.uint64(56)) | (members >> np.uint64(8))
            sizes = np.diff(begins)
            firsts = sizes - _least_overlap(sizes, similarity) + 1
            for a, n, k, code in zip(begins.tolist(), sizes.tolist(), firsts.tolist(), signatures(members, begins).tolist(), strict=False):
                if n and code not in seen:
                    seen.add(code)
                    first = np.argpartition(order[a : a + n], k - 1)[:k]
                    first = first[np.argsort(order[a : a + n][first])]
                    held.append((members[a : a + n][first], np.full(k, code), (n << 32) + np.arange(k)))
            if sum(len(x[0]) for x in held) > 1 << 20:
                yield from _packed(held, fragments, table.value, frequent)
                held = []
        yield from _packed(held, fragments, table.value, frequent)

    packed = docs.mapInArrow(cut, "fragment int, shingles binary, classes binary, sizes binary")
    lists = packed.repartitionById(fragments, F.col("fragment")).mapInArrow(_lists(similarity), "list long, class long, n long, other long")
    return lists.distinct()


def _packed(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]], fragments: int, levels: np.ndarray, frequent: float) -> Iterator[pa.RecordBatch]:
    """Postings by fragment of the order; those of frequent shingles are dealt by class, and their sizes are negative.

    The lower half of a size holds the shingle's place in the set.
    """
    if not held:
        return
    shingles, classes, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
    hot = levels[shingles >> np.uint64(64 - SLOT_BITS)] >= frequent
    spot = np.where(hot, classes.view(np.uint64) >> np.uint64(32), shingles >> np.uint64(32))
    fragment = ((spot * np.uint64(fragments)) >> np.uint64(32)).astype(np.int32)
    sizes = np.where(hot, -sizes, sizes)
    order = np.argsort(fragment, kind="stable")
    cuts = np.flatnonzero(np.diff(fragment[order], prepend=-1))
    pieces = [np.split(x[order], cuts[1:]) for x in (shingles, classes, sizes)]
    yield pa.RecordBatch.from_arrays([pa.array(fragment[order][cuts]), *[pa.array([p.tobytes() for p in x], pa.binary()) for x in pieces]], ["fragment", "shingles", "classes", "sizes"])


def _lists(similarity: int):
    """Build the posting lists of a fragment from its packed rows."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[bytes]] = [[], [], []]
        for batch in batches:
            for held, name in zip(parts, ("shingles", "classes", "sizes"), strict=True):
                held += batch.column(name).to_pylist()
        shingles, classes, sizes = (np.frombuffer(b"".join(p), kind) for p, kind in zip(parts, (np.uint64, np.int64, np.int64), strict=True))
        hot = sizes < 0
        yield _rows(shingles[hot].view(np.int64), classes[hot], -sizes[hot] >> 32)
        shingles, classes, sizes = shingles[~hot], classes[~hot], sizes[~hot]
        order = np.lexsort((classes, sizes, shingles))
        shingles, classes, sizes = shingles[order], classes[order], sizes[order]
        new = np.ones(len(order), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (classes[1:] != classes[:-1])
        shingles, classes, sizes, places = shingles[new], classes[new], sizes[new] >> 32, sizes[new] & 0xFFFFFFFF
        held = _with_partner(shingles, sizes, places, similarity)
        shingles, classes, sizes, places = shingles[held], classes[held], sizes[held], places[held]
        # members are in order of size: a gap that no similar pair can span ends a list
        apart = np.ones(len(shingles) + 1, bool)
        apart[1:-1] = (shingles[1:] != shingles[:-1]) | (100 * sizes[:-1] < similarity * sizes[1:])
        cuts = np.flatnonzero(apart)
        lengths = np.diff(cuts)
        keys = np.add.reduceat(mixed(classes.view(np.uint64)).view(np.int64), cuts[:-1]) if len(classes) else classes
        pairs = cuts[:-1][lengths == 2]
        shared = _pair_overlap(sizes[pairs], sizes[pairs + 1], similarity)
        open_pairs = (places[pairs] <= sizes[pairs] - shared) & (places[pairs + 1] <= sizes[pairs + 1] - shared)
        pairs, pair_keys = pairs[open_pairs], keys[lengths == 2][open_pairs]
        yield _rows(pair_keys, classes[pairs], sizes[pairs], classes[pairs + 1])
        longer = np.repeat(lengths > 2, lengths)
        yield _rows(np.repeat(keys, lengths)[longer], classes[longer], sizes[longer])

    return build


def _with_partner(shingles: np.ndarray, sizes: np.ndarray, places: np.ndarray, similarity: int) -> np.ndarray:
    """Which postings, in order of shingle and size, can be the first that a similar pair shares.

    The smaller set of a pair has it early enough for the rest to hold the
    overlap; a posting stays if such a set of its list is in reach.
    """
    none = np.zeros(min(len(sizes), 1), bool)
    early = places <= sizes - _pair_overlap(sizes, sizes, similarity)
    last = np.maximum.accumulate(np.where(early, np.arange(len(sizes)), -1))[:-1]
    smaller = np.concatenate((none, (last >= 0) & (shingles[last] == shingles[1:]) & (100 * sizes[last] >= similarity * sizes[1:])))
    larger = np.concatenate(((shingles[1:] == shingles[:-1]) & (100 * sizes[:-1] >= similarity * sizes[1:]), none))
    return smaller | (early & larger)


def _rows(lists: np.ndarray, classes: np.ndarray, sizes: np.ndarray, others: np.ndarray | None = None) -> pa.RecordBatch:
    other = pa.nulls(len(lists), pa.int64()) if others is None else pa.array(others)
    return pa.RecordBatch.from_arrays([pa.array(lists), pa.array(classes), pa.array(sizes), other], ["list", "class", "n", "other"])


def _sketch(members: np.ndarray) -> list[tuple]:
    """Parity of the number of members in each of ``SKETCH_BITS`` slots."""
    odd = np.bincount((members & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1 == 1
    return [(np.packbits(odd).view(np.int64),)]


def _fragments(members: np.ndarray) -> list[tuple]:
    """The set cut at fixed borders of the order."""
    return [(i, part.view(np.int64)) for i, part in enumerate(np.split(members, np.searchsorted(members, _BORDERS))) if len(part)]


_BORDERS = np.array([i * (2**64 // FRAGMENTS) for i in range(1, FRAGMENTS)], np.uint64)


def _similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) that are similar: overlaps are counted by fragment and summed per pair.

    A set that comes twice is counted once.
    """
    pairs = saved(pairs)
    own = lambda name: light(saved(pairs.select(F.col(name).alias("class")).distinct()))
    side = lambda name: sets.join(own(name), "class", "left_semi").select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), "fragment", F.col("shingles").alias(f"of_{name}"))
    each = pairs.withColumn("fragment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(FRAGMENTS - 1).cast("long"))))
    both = each.join(side("a").hint("merge"), ["a", "fragment"]).join(side("b").hint("merge"), ["b", "fragment"])
    counts = both.select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    once = counts.groupBy("a", "b", "n_a", "n_b", "fragment").agg(F.max("shared").alias("shared"))
    summed = once.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return summed.where(100 * F.col("shared") >= similarity * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def _near(pairs: DataFrame, sketches: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose sketches don't rule out similarity."""
    side = lambda name: sketches.select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"of_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    apart = F.aggregate(F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return both.where(apart * (100 + similarity) <= (F.col("n_a") + F.col("n_b")) * (100 - similarity)).select("a", "b")


def _compare(similarity: int, crossing: bool):
    """Pairs of a list's members whose sketches don't rule out similarity.

    Either a spanning forest of them, or all that cross two components.
    """

    def compare(keys: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("class")  # so that lists with nearly the same members give the same pairs
        classes, sizes, label = (table.column(c).to_numpy() for c in ("class", "n", "label"))
        if crossing and (label == label[0]).all():
            return _PAIRS.empty_table()
        sketches = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(classes), -1)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def near(i: int, others: np.ndarray) -> np.ndarray:
            # |x - y| + |y - x| <= (|x| + |y|) (100 - s) / (100 + s) for similar sets, and parity can only hide differences
            apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            return others[(apart * (100 + similarity) <= (sizes[others] + sizes[i]) * (100 - similarity)) & (100 * np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i]))]

        if crossing:
            for i in range(len(classes) - 1):
                later = np.arange(i + 1, len(classes))
                hits = near(i, later[label[later] != label[i]])
                found.append((np.full(len(hits), classes[i]), classes[hits]))
        else:
            left = np.arange(len(classes))
            while len(left):
                waiting, left = [left[0]], left[1:]
                while waiting and len(left):
                    i = waiting.pop()
                    hits = near(i, left)
                    found.append((np.full(len(hits), classes[i]), classes[hits]))
                    waiting += hits.tolist()
                    left = np.setdiff1d(left, hits, assume_unique=True)
        a, b = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else ((), ())))
        return pa.table([np.minimum(a, b), np.maximum(a, b)], _PAIRS)

    return compare


_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _blocks(lists: DataFrame) -> DataFrame:
    """Cut long lists into blocks, and give every two blocks of a list a group of their own."""
    sizes = lists.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = lists.join(sizes, "list").withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    both = dealt.select("list", "class", "label", "own", "blocks", other).where("blocks = 1 or own <> with")
    return both.select("list", "class", "label", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"))


def similar_classes(docs: DataFrame, similarity: int = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """(id, n, class) of all rows of (id, text), and (a, b): the least class b that class a is linked with."""
    members, levels = _classes(docs)
    fragments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = saved(_postings(docs, levels, similarity, fragments))
    twos = postings.where("other is not null").select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()
    wanted = postings.select("class").union(postings.where("other is not null").select("other")).distinct()
    sketches = saved(class_sets(docs, members, wanted, _sketch, "sketch array<long>").dropDuplicates(["class"]))
    lists = postings.where("other is null").select("list", "class")
    forest = _blocks(lists.withColumn("label", F.col("class"))).join(sketches, "class").groupBy("list", "i", "j").applyInArrow(_compare(similarity, False), "a long, b long")
    tried = saved(_near(twos, sketches, similarity).union(forest).distinct())
    # a pair that crosses components later on has near partners in the same list, so its sets are here as well
    compared = tried.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sets = saved(class_sets(docs, members, compared, _fragments, "fragment long, shingles array<long>"))
    links = saved(_similar(tried, sets, similarity))
    roots = components(links)
    labelled = lists.join(roots.select(F.col("a").alias("class"), F.col("b").alias("root")), "class", "left").withColumn("label", F.coalesce("root", "class")).drop("root")
    mixed_lists = labelled.groupBy("list").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("list")
    crossed = saved(labelled.join(mixed_lists, "list", "left_semi").select("list", "class", "label"))
    rest = _blocks(crossed).join(sketches, "class").groupBy("list", "i", "j").applyInArrow(_compare(similarity, True), "a long, b long")
    more = _similar(rest.distinct().join(tried, ["a", "b"], "left_anti"), sets, similarity)
    return members, components(roots.union(more))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """Per document the size of its shingle set and its component: the smallest id reachable by links.

    A set holds the distinct runs of five words, A-Z as a-z; a shorter text is
    one run.  Two documents are linked when their sets overlap by at least
    ``similarity`` percent of their union.  Null, empty and blank texts have an
    empty set and are linked with nothing.  A null id never names a component
    that has another.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    members, roots = similar_classes(rows, similarity)
    return component_ids(members, roots).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: int = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without those that are linked to one with a smaller id; a row with a null id stays."""
    others = link_documents(docs, id_col, text_col, similarity).where(F.col(id_col) > F.col("component_id")).select(F.col(id_col).alias("_linked")).distinct()
    return docs.join(others, F.col(id_col) == F.col("_linked"), "left_anti")
