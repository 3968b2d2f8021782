"""What each filter of a chain removes, in every order in which the filters could run.

Each document has a mask of the filters that it fails. Per part of the corpus, the masks are counted and
kept as a decision diagram: one level per filter, a branch for passing and one for failing it, and the
counts below each node. What an order of filters does is read from its all-pass path: at every level the
failing branch holds what this filter removes from what the earlier ones kept. Another order comes from
swapping two neighbouring levels, which changes nothing but the nodes of these two; a sequence of such
swaps goes through all orders.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.session import shared_root

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_REPEATED = 1 << FILTERS.index("E")

Counts = tuple[int, ...]


class Diagram:
    """A reduced decision diagram of failure masks; every node knows the counts below it.

    A node is ``(pass branch, fail branch)``, a leaf a tuple of counts. Equal nodes are kept once.
    """

    def __init__(self, counts: dict[int, Counts], levels: str = FILTERS):
        self.order = list(levels)
        self._nodes: dict[tuple, int] = {}
        self._parts: list[tuple] = []
        self._sums: list[Counts] = []
        nothing = tuple(0 for _ in next(iter(counts.values()), ()))
        row = [self._leaf(counts.get(mask, nothing)) for mask in range(1 << len(levels))]
        while len(row) > 1:  # the highest bit is at the root
            row = [self._node(row[k], row[k + 1]) for k in range(0, len(row), 2)]
        self.root = row[0]
        self.order.reverse()

    def _keep(self, key: tuple, sums: Counts) -> int:
        if key not in self._nodes:
            self._nodes[key] = len(self._parts)
            self._parts.append(key)
            self._sums.append(sums)
        return self._nodes[key]

    def _leaf(self, counts: Counts) -> int:
        return self._keep(("leaf", counts), counts)

    def _node(self, passed: int, failed: int) -> int:
        return self._keep((passed, failed), tuple(map(sum, zip(self._sums[passed], self._sums[failed]))))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below it."""
        def rebuilt(node: int, depth: int) -> int:
            passed, failed = self._parts[node]
            if depth:
                return self._node(rebuilt(passed, depth - 1), rebuilt(failed, depth - 1))
            (both, second), (first, none) = self._parts[passed], self._parts[failed]
            return self._node(self._node(both, first), self._node(second, none))

        self.root = rebuilt(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Counts, Counts, Counts]]:
        """``(filter, kept, removed, failing only this one)`` along the all-pass path."""
        node = self.root
        for name in self.order:
            node, failed = self._parts[node]
            only = failed
            while self._parts[only][0] != "leaf":
                only = self._parts[only][0]
            yield name, self._sums[node], self._sums[failed], self._sums[only]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places of the swaps that lead through all orders of ``n`` things, each order once."""
    if n > 1:
        down = True
        for place in [*neighbour_swaps(n - 1), None]:
            yield from range(n - 2, -1, -1) if down else range(n - 1)
            if place is not None:
                yield place + down  # the last thing stands at the front after going down
            down = not down


STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def order_steps(part: str, counts: dict[int, Counts]) -> list[tuple]:
    """All steps of all orders for one part; ``counts`` gives (documents, good, toxic) per mask."""
    diagram, found, removed_by = Diagram(counts), [], dict.fromkeys(FILTERS, 0)
    failing = {}
    for place in [*neighbour_swaps(len(FILTERS)), None]:
        order = "".join(diagram.order)
        for step, (name, kept, removed, only) in enumerate(diagram.steps(), 1):
            found.append((part, order, step, kept[0], removed[0], only[0], removed[1], removed[2]))
            removed_by[name] += removed[0]
            if step == 1:
                failing[name] = removed[0]
        if place is not None:
            diagram.swap(place)
    return [(p, order, step, kept, removed, failing[order[step - 1]] - removed, only, good, toxic, removed_by[order[step - 1]])
            for p, order, step, kept, removed, only, good, toxic in found]


def _text_mask(text: bytes, length: int) -> int:
    """Bits of the filters A to D that a text fails."""
    words = text.split()  # of bytes: at ASCII white space only
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS * length) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def failure_masks(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, mask)`` for each row of ``docs(doc_id, text, lang)``: which filters it fails.

    A: under 100 words; B: under 80 % distinct words; C: over 10 % capital letters A-Z; D: holds one of
    ``#$%&*|``; E: the same text as a document with a smaller id, anywhere in the table. A null text
    counts as an empty one, a null language as an empty part; null ids come first.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [_text_mask(t, n) for t, n in zip(*(batch.column(c).to_pylist() for c in ("text", "length")))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(masks, pa.int32())], ["doc_id", "part", "key", "key2", "mask"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keys = [F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2")]
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    # written first: Spark splits the tasks of a very common text only if both sides are shuffled for the join
    shared_root(docs.sparkSession)
    place = F.coalesce(doc_id, F.lit(-(1 << 63)))
    first = (docs.select(*keys, place.alias("place")).groupBy("key", "key2").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where("first < last").select("key", "key2", "first").checkpoint())
    masks = (docs.select(doc_id, F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), *keys, text.cast("binary").alias("text"), F.length(text).alias("length"))
             .mapInArrow(judge, "doc_id long, part string, key long, key2 long, mask int"))
    repeated = F.coalesce(F.coalesce("doc_id", F.lit(-(1 << 63))) > F.col("first"), F.lit(False))
    return (masks.join(first, ["key", "key2"], "left")
            .select("doc_id", "part", F.when(repeated, F.col("mask") + _REPEATED).otherwise(F.col("mask")).alias("mask")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the filters of :func:`failure_masks`, per part.

    ``labels(doc_id, quality, toxic)`` tells good (quality 1) and toxic documents; several labels of one
    document count as one that has all their marks. ``kept`` and ``removed`` are documents after and at
    the step, ``redundant`` those failing its filter but removed earlier, ``unique_fails`` those failing
    only this filter, ``good_lost`` and ``toxic_lost`` labelled ones removed here, and ``shapley`` what the
    filter removes over all orders. Without documents there are no rows.
    """
    marked = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("long")).alias(name)
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(marked("quality"), marked("toxic"))
    counts = (failure_masks(docs).join(marks, "doc_id", "left").groupBy("part", "mask")
              .agg(F.count(F.lit(1)).alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("quality", "toxic"))))

    def read(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()  # one for each mask at most
        steps = order_steps(rows[0]["part"], {r["mask"]: (r["n"], r["quality"], r["toxic"]) for r in rows})
        names = [c.split()[0] for c in STEPS.split(", ")]
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*steps), kinds)], names)

    return counts.groupBy("part").applyInArrow(read, STEPS)
