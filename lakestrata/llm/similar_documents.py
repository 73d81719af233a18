"""Near-duplicate documents: Jaccard similarity of word shingles by T-occurrence search.

Two sets of a and b shingles are similar if they share at least
T = t (a + b) / (1 + t) of them. Steps:

1. Documents with equal sets become one node.
2. All nodes list their shingles in one order, those that are frequent in the
   corpus last. Similar sets must meet in the first 1 - t of that order, and
   often enough; the inverted lists of those shingles give the candidates.
   Nodes that share much with the same node form a bundle, which is compared
   as a whole, in blocks; pairs are listed only between bundles.
3. A node searches the inverted lists of its candidates (DivideSkip): short
   lists are merged through a heap, long ones are probed by binary search.
4. Links join nodes into components. What they leave apart in a bundle of
   several blocks is then searched for in the other blocks, so no link is lost.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import stored
from lakestrata.llm.components import connected_components
from lakestrata.llm.shingles import set_ids, shingle_sets

#: Similarity as a fraction: |a and b| * 4 >= 3 * |a or b|.
NUMERATOR, DENOMINATOR = 3, 4
_BLOCK, _BLOCK_SHINGLES = 500, 1_000_000  # candidates that one search looks at, and their shingles
_SLOTS = 1 << 26  # nodes to compare are marked by the last bits of their ids
_TOGETHER, _PAIRS = -2, -1  # chunks of searches within a bundle's part and of single pairs
_LOOSE = 8  # sets with the same lead are searched together if they share an eighth of what similar ones do


def needed_overlap(a: int | np.ndarray, b: int | np.ndarray) -> int | np.ndarray:
    """Least number of common shingles of two similar sets of these sizes."""
    return -(-NUMERATOR * (a + b) // (NUMERATOR + DENOMINATOR))


def _batches(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    for start in range(0, len(texts), 1000):
        yield start, shingle_sets(texts.slice(start, 1000).to_pylist())


def _describe(docs: DataFrame, most: int) -> DataFrame:
    """A row for each document (``doc_id, node, size``) and, with no ``node``, one for each frequent shingle of a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, met = pd.Series(dtype=np.int64), np.zeros(1 << 25, bool)  # met: slots of shingles that the task has seen
        for batch in batches:
            for start, sets in _batches(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(sets)), pa.array(set_ids(sets)),
                     pa.array([len(s) for s in sets], pa.int64()), pa.nulls(len(sets), pa.int64())],
                    ["doc_id", "node", "size", "shingle"])
                again = []
                for own in sets:
                    slots = (own >> np.uint64(39)).view(np.int64)
                    again.append(own[met[slots]])
                    met[slots] = True
                values, n = np.unique(np.concatenate(again), return_counts=True)
                counts = counts.add(pd.Series(n, values.view(np.int64)), fill_value=0)
                if len(counts) > most:  # Misra-Gries: the frequent ones stay
                    counts = counts - np.partition(counts.to_numpy(), -most)[-most]
                    counts = counts[counts > 0]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(counts), pa.int64()), pa.nulls(len(counts), pa.int64()),
             pa.array(counts.to_numpy(np.int64)), pa.array(counts.index.to_numpy(np.int64))],
            ["doc_id", "node", "size", "shingle"])

    return docs.mapInArrow(run, "doc_id long, node long, size long, shingle long")


def _most_frequent(counts: DataFrame, most: int) -> np.ndarray:
    """Sorted shingles of ``counts`` above the count that ``most`` of them reach; only these go to the driver."""
    left, least = most, None
    for n, shingles in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        left -= shingles
        if left < 0:
            break
        least = n
    chosen = [] if least is None else counts.where(F.col("n") >= least).select("shingle").toPandas()["shingle"]
    return np.sort(np.array(chosen, np.int64).view(np.uint64))


def _first_shingles(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``shingle, node, size`` for the part of each set in which similar sets must meet; each node once a task."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = shared.value, set()
        for batch in batches:
            for _, sets in _batches(batch.column(1)):
                found = []
                for node, own in zip(set_ids(sets).tolist(), sets, strict=True):
                    if node in seen or not len(own):
                        continue
                    seen.add(node)
                    if len(common):
                        late = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own
                        own = np.concatenate([own[~late], own[late]])
                    first = own[: len(own) + NUMERATOR * len(own) // -DENOMINATOR + 1]
                    found.append((first, node, len(own)))
                if found:
                    repeat = [len(f) for f, _, _ in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate([f for f, _, _ in found]).view(np.int64)),
                         pa.array(np.repeat([n for _, n, _ in found], repeat)),
                         pa.array(np.repeat([s for _, _, s in found], repeat).astype(np.int32))],
                        ["shingle", "node", "size"])

    return docs.mapInArrow(run, "shingle long, node long, size int")


def _shared_only(lists: DataFrame) -> DataFrame:
    """Rows of shingles that more than one node has; ``lead`` is the least of these nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.zeros((2, 0), np.int64)  # the row before: a node that several tasks list counts once
        lead = last = None  # of the shingle that the batch before ended with; last: its first row, if still alone
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle, node, size = (c.to_numpy() for c in batch.columns)
            keys = np.column_stack([before, np.stack([shingle, node])])
            new = np.r_[[True] * (1 - before.shape[1]), (keys[:, 1:] != keys[:, :-1]).any(axis=0)].astype(bool)
            before = keys[:, -1:]
            if not new.any():
                continue
            shingle, node, size = shingle[new], node[new], size[new]
            if last is not None:
                shingle, node, size = np.r_[last[0], shingle], np.r_[last[1], node], np.r_[last[2], size]
            first = np.r_[True, shingle[1:] != shingle[:-1]]
            leads = node[first][np.cumsum(first) - 1]
            if lead is not None and shingle[0] == lead[0]:
                leads[shingle == lead[0]] = lead[1]
            keep = (node != leads) | np.r_[(shingle[1:] == shingle[:-1]) & (node[1:] != node[:-1]), False] & first
            open_ = first[-1] and not (lead is not None and shingle[-1] == lead[0])
            last = (shingle[-1], node[-1], size[-1]) if open_ else None
            lead = None if open_ else (shingle[-1], leads[-1])
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (shingle, node, size.astype(np.int32), leads)],
                                             ["shingle", "node", "size", "lead"])

    return (lists.repartition("shingle").sortWithinPartitions("shingle", "node")
            .mapInArrow(run, "shingle long, node long, size int, lead long"))


def _enough(pairs: DataFrame, share: int = 1) -> DataFrame:
    """Pairs (``a, b, size_a, size_b``, a row for each common first shingle) that can still be similar.

    ``share``: part of the common first shingles of similar sets that is enough here.
    """
    least, most = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    needed = F.ceil(NUMERATOR * (F.col("size_a") + F.col("size_b")) / (NUMERATOR + DENOMINATOR))
    rest = F.ceil(NUMERATOR * most / DENOMINATOR) - 1  # what sets can share after their first part
    return (pairs.where(DENOMINATOR * least >= NUMERATOR * most).groupBy("a", "b", "size_a", "size_b").count()
            .where(F.col("count") * share + rest >= needed).select("a", "b", "size_b"))


class InvertedLists:
    """For each shingle of ``sets`` (all sorted and distinct), which of them have it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = [len(s) for s in sets]
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], owners[order]

    def search(self, query: np.ndarray) -> list[int]:
        """Positions of the sets that are similar to ``query``, by DivideSkip."""
        needed = [needed_overlap(len(query), n) for n in self.sizes]
        low = np.searchsorted(self.shingles, query)
        high = np.searchsorted(self.shingles, query, side="right")
        lists = sorted((self.owners[a:b].tolist() for a, b in zip(low, high, strict=True) if b > a), key=len, reverse=True)
        if not lists:
            return []
        long_ = min(int(min(needed) / (0.01 * log2(len(lists[0]) + 1) + 1)), min(needed) - 1)
        found = []
        for other, run in groupby(heapq.merge(*lists[long_:])):
            count, left = sum(1 for _ in run), min(long_, len(lists))
            for own in lists[:long_]:
                if count >= needed[other] or count + left < needed[other]:
                    break
                at = bisect_left(own, other)
                count += at < len(own) and own[at] == other
                left -= 1
            if count >= needed[other]:
                found.append(other)
        return found


def linked(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between similar sets, until they join all that are connected.

    A pair is settled once one of the two has been searched for, or links lead
    from one to the other.
    """
    lists, group, open_ = InvertedLists(sets), list(range(len(sets))), set(range(len(sets)))
    query = 0
    while True:
        open_.discard(query)
        for other in lists.search(sets[query]):
            if group[other] != group[query]:
                yield query, other
                old, new = group[other], group[query]
                group = [new if g == old else g for g in group]
        groups = Counter(group[i] for i in open_)
        if len(groups) < 2:
            return
        largest = groups.most_common(1)[0][0]
        query = min(i for i in open_ if group[i] != largest)


def joining(links: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Those of ``links`` that join what the ones before them leave apart."""
    leader = {}

    def lead(x: int) -> int:
        while leader.setdefault(x, x) != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    for a, b in links:
        if lead(a) != lead(b):
            leader[lead(a)] = lead(b)
            yield a, b


def _marks(nodes: DataFrame) -> np.ndarray:
    """A bit for every slot, set where ``nodes`` has an id: 8 MB, however many nodes there are."""
    words = (nodes.select(F.expr(f"(node & {_SLOTS - 1}) div 64").alias("word"), F.expr("shiftleft(1L, int(node & 63))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    marks = np.zeros(_SLOTS // 64, np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return marks


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node, text`` for the nodes of ``wanted`` and few others, so that texts without candidates aren't shuffled; each node once a task."""
    shared = docs.sparkSession.sparkContext.broadcast(_marks(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = shared.value, set()
        for batch in batches:
            for start, sets in _batches(batch.column(1)):
                ids = set_ids(sets)
                marked = np.flatnonzero(marks[(ids & (_SLOTS - 1)) >> 6] >> (ids & 63) & 1)
                new = [i for i, n in zip(marked.tolist(), ids[marked].tolist(), strict=True) if n not in seen and not seen.add(n)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[new]), batch.column(1).slice(start, len(sets)).take(
                    pa.array(new, pa.int64()))], ["node", "text"])

    return docs.mapInArrow(run, "node long, text string")


def _search(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Links ``a, b`` between groups of nodes whose sets are similar, within each ``block, part, chunk`` of ``wanted``.

    Nodes that ``asks`` are compared with those that don't; in the chunk
    ``_TOGETHER`` all are compared with each other. ``group`` names what a node
    is known to belong to, so many similar nodes of two groups give one link.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from batch.itertuples(index=False, name=None)

        for (*_, chunk), members in groupby(rows(), key=lambda r: r[:3]):
            asking, others, groups = {}, {}, {}
            for *_, asks, node, group, text in members:
                (asking if asks else others)[node] = text
                groups[node] = group
            nodes, found = list(others), []
            if asking and others:
                lists = InvertedLists(shingle_sets(list(others.values())))
                found = ((node, nodes[i]) for node, own in zip(asking, shingle_sets(list(asking.values())), strict=True)
                         for i in lists.search(own))
            elif chunk == _TOGETHER and len(nodes) > 1:
                found = ((nodes[i], nodes[j]) for i, j in linked(shingle_sets(list(others.values()))))
            yield pd.DataFrame(list(joining((groups[a], groups[b]) for a, b in found)), columns=["a", "b"], dtype="int64")

    keys = ["block", "part", "chunk"]
    return (wanted.join(_texts(docs, wanted).hint("merge"), "node").select(*keys, "asks", "node", "group", "text").repartition(*keys)
            .sortWithinPartitions(*keys).mapInPandas(compare, "a long, b long"))


def _parts(nodes: DataFrame, name: str) -> DataFrame:
    """How many blocks the ``nodes`` (``block, node, size``) of each block's search need, as column ``name``."""
    return nodes.groupBy("block").agg(F.ceil(F.greatest(F.count("*") / _BLOCK, F.sum("size") / _BLOCK_SHINGLES))
                                      .cast("int").alias(name))


def _part(parts: str, seed: int) -> Column:
    return F.pmod(F.hash("node", F.lit(seed)), F.col(parts))


def _every(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def _pairs_to_search(pairs: DataFrame) -> DataFrame:
    """Each ``a`` of ``pairs`` asks, in blocks, for its candidates ``b``."""
    rows = pairs.select(F.col("a").alias("block"), F.col("b").alias("node"), F.col("size_b").alias("size"))
    rows = stored(rows.join(_parts(rows, "parts").hint("merge"), "block").select("block", _part("parts", 1).alias("part"), "node"))
    return (rows.withColumn("asks", F.lit(False))
            .union(rows.select("block", "part", F.col("block").alias("node"), F.lit(True)).distinct())
            .select("block", "part", F.lit(_PAIRS).alias("chunk"), "asks", "node", F.col("node").alias("group")))


def _across(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Searches between the parts of a bundle: whatever links don't join to its largest group asks in all other parts."""
    rows = stored(placed.where("parts > 1").join(nodes.hint("merge"), "node", "left").withColumn("group", F.coalesce("component", "node")))
    largest = (rows.groupBy("block", "group").agg(F.count("*").alias("n")).groupBy("block")
               .agg(F.max(F.struct("n", "group")).getField("group").alias("largest")))
    asking = stored(rows.join(largest.hint("merge"), "block").where("group <> largest"))
    chunks = stored(_parts(asking, "chunks"))
    return (rows.join(chunks.hint("merge"), "block").select("block", "part", _every("chunks").alias("chunk"), F.lit(False).alias("asks"), "node", "group")
            .union(asking.join(chunks.hint("merge"), "block").withColumn("chunk", _part("chunks", 2)).withColumn("other", _every("parts"))
                   .where("other <> part").select("block", "other", "chunk", F.lit(True), "node", "group")))


def similar_documents(docs: DataFrame, most_frequent: int = 100_000) -> DataFrame:
    """Groups of documents that links of similar word shingles connect.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id``,
    the smallest ``doc_id`` that the row reaches. A text of fewer than five
    words is one shingle; an empty or NULL text has none and stays alone.
    Rows that repeat a ``doc_id`` are compared each by its own text.
    ``most_frequent`` only sets the order of shingles, not the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    facts = stored(_describe(docs, most_frequent))
    frequent = _most_frequent(facts.where("node is null").groupBy("shingle").agg(F.sum("size").alias("n")), most_frequent)
    lists = stored(_shared_only(_first_shingles(docs, frequent)))
    sizes = stored(lists.select("node", "size").distinct())
    bundles = connected_components(_enough(
        lists.where("node <> lead").join(sizes.select(F.col("node").alias("lead"), F.col("size").alias("lead_size")).hint("merge"), "lead")
        .select(F.col("lead").alias("a"), F.col("node").alias("b"), F.col("lead_size").alias("size_a"),
                F.col("size").alias("size_b")), _LOOSE))
    placed = bundles.join(sizes.hint("merge"), "node").withColumnRenamed("component", "block")
    placed = stored(placed.join(_parts(placed, "parts").hint("merge"), "block").withColumn("part", _part("parts", 0)))
    together = placed.select("block", "part", F.lit(_TOGETHER).alias("chunk"), F.lit(False).alias("asks"), "node", F.col("node").alias("group"))
    links = stored(_search(docs, stored(together.union(_pairs_to_search(stored(_between(lists, bundles)))))))
    nodes = connected_components(links)
    across = stored(_across(placed, nodes))
    if not across.isEmpty():
        nodes = connected_components(links.union(_search(docs, across)))
    rows = facts.where("node is not null").join(nodes.hint("merge"), "node", "left")
    group = F.coalesce("component", "node")
    least = rows.where("size > 0").groupBy(group.alias("group")).agg(F.min("doc_id").alias("least"))
    return (rows.withColumn("group", F.when(F.col("size") > 0, group)).join(least.hint("merge"), "group", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")))


def _between(lists: DataFrame, bundles: DataFrame) -> DataFrame:
    """Candidate pairs ``a, b, size_b`` of different bundles."""
    rows = stored(lists.join(bundles.hint("merge"), "node", "left").select("shingle", "node", "size", F.coalesce("component", "node").alias("component")))
    mixed = rows.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    rows = rows.join(mixed.select("shingle").hint("merge"), "shingle", "left_semi")
    a, b = (rows.select("shingle", F.col("node").alias(n), F.col("size").alias(f"size_{n}"),
                        F.col("component").alias(f"component_{n}")) for n in "ab")
    return _enough(a.join(b.hint("merge"), "shingle").where("a < b and component_a <> component_b"
                                              f" and {DENOMINATOR} * size_a >= {NUMERATOR} * size_b"
                                              f" and {DENOMINATOR} * size_b >= {NUMERATOR} * size_a"))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar documents, the one with the smallest ``doc_id``, and all columns.

    Documents without words are not similar to anything and stay. Expects each
    ``doc_id`` once, as after exact deduplication; of rows that repeat the
    smallest id of a group all stay. A NULL ``doc_id`` stays.
    """
    dropped = (similar_documents(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("__id")).distinct())
    return docs.join(dropped, F.col("doc_id").cast("long") == F.col("__id"), "left_anti")
