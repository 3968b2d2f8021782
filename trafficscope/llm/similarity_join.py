"""Jaccard similarity join of documents over word shingles.

Documents are linked when the Jaccard similarity of their shingle sets reaches a threshold. The
join is exact and never forms all pairs:

1. Every document is reduced to its shingle hashes; equal sets form one class, and only the first
   document of a class is read further. A fixed part of all hashes, in four bytes each, is enough to
   tell most classes without a link: two similar sets differ in few shingles, so each class with a
   link shares most of its part. Only the rest is compared by whole sets.
2. Shingles of these classes are dealt out by hash. Those that occur in a single class can't contribute to any
   overlap, so they sort first in the global order and only shared shingles are kept. A class with
   too few shared shingles to reach the threshold needs no further work.
3. With shingles in a global order, two similar sets share at least L shingles within prefixes
   that are L - 1 longer than the shortest sufficient ones. L is chosen for each class by how many
   candidates its prefix would bring: crowded prefixes are lengthened and ask for more matches.
4. Classes that share a prefix shingle, directly or through others, form a group. Large groups are
   cut into blocks that have a few classes in common, which connects near copies in one pass. Only
   classes still apart from the largest component are then compared with the whole group, in pairs
   of blocks. Only links that join two so far unconnected classes leave a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.llm.components import connected_components, join_summary
from trafficscope.llm.word_hashes import shingle_sets
from trafficscope.session import shared_root

SHINGLE_WORDS = 5
THRESHOLD = 0.75
#: Shingles that one task of the shared-shingle search holds, about.
BUCKET_SHINGLES = 2_000_000
#: Shortened shingles that one task of the search for possible links holds, about.
BUCKET_PARTS = 4_000_000
#: Most bits that mark documents for the next step (8 MB). With more documents than bits, more are read than needed.
MOST_MARKS = 1 << 26
#: A shingle in so many sets of one batch is known to be shared; only a marker of it is dealt out.
BATCH_SHARED = 64
#: Shingles in so many sets come later in the global order, so that passages of many documents seldom reach a prefix.
FREQUENT = (4, 8, 16)
#: Classes in a block.
BLOCK = 1_000
#: Classes of a large group that all of its blocks get, about.
PIVOTS = 50
#: Longest extension of a prefix, and the most shared shingles asked for.
MOST_MATCHES = 16
ROWS_AT_ONCE = 2_000

_PACKED = "bucket int, sets binary, sizes binary, counts binary, shingles binary"


def _set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _compared_part(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """The shingles whose hashes are in the part that is compared first, larger than what similar sets can differ in."""
    return shingles[(shingles & np.uint64(0xFFFF)) < np.uint64(min(1.0, 1.5 * (1 - threshold)) * 0x10000)]


def shingle_classes(docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, n_shingles, n_part, needed, set_key)`` for each row; equal sets have equal keys.

    ``n_part`` is the number of shingles in the part that is compared first. A set with a link shares at least
    ``needed`` of them. Keys have 64 bits: among a billion different sets, two share a key with a chance of 3 %.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_batches(batches):
            sets = shingle_sets(batch.column(1).to_pylist(), width)
            parts = [len(_compared_part(s, threshold)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(parts, pa.int32()),
                 pa.array([n - len(s) + least_overlap(len(s), threshold) for n, s in zip(parts, sets)], pa.int32()),
                 pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "n_part", "needed", "set_key"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(reduce, "doc_id long, n_shingles long, n_part int, needed int, set_key long"))


def _marks(firsts: DataFrame) -> np.ndarray:
    """Bits that mark the first document of each class of ``firsts(set_key, lowest)``, for :func:`_marked_sets`."""
    bits = min(MOST_MARKS, 1 << max(15, (16 * firsts.count()).bit_length()))
    slot = F.col("set_key").bitwiseXOR(F.coalesce("lowest", F.lit(0))).bitwiseAND(F.lit(bits - 1))
    rows = (firsts.select(F.shiftright(slot, 15).alias("block"), slot.bitwiseAND(F.lit(0x7FFF)).alias("bit"))
            .repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")))
    marks = np.zeros((bits >> 15, 4096), dtype=np.uint8)
    for row in rows.collect():  # 8 MB at most
        marks[row.block] = np.frombuffer(row.bits, dtype=np.uint8)
    return marks.ravel()


def _marked_sets(batch: pa.RecordBatch, width: int, marks: np.ndarray) -> dict[int, np.ndarray]:
    """Shingle sets by key, of all marked documents and a few others whose bit is set by chance."""
    sets = {}
    for doc_id, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1).to_pylist(), width)):
        if len(found):
            key = _set_key(found)
            slot = (key ^ (doc_id or 0)) & (8 * len(marks) - 1)
            if marks[slot >> 3] >> (slot & 7) & 1:
                sets[key] = found
    return sets


def _crowded(shingles: np.ndarray) -> np.ndarray:
    """Shingles that occur at least BATCH_SHARED times in a batch."""
    slot = (shingles & np.uint64(0xFFFFF)).astype(np.int64)
    often = np.flatnonzero(np.bincount(slot, minlength=1 << 20)[slot] >= BATCH_SHARED)
    values, counts = np.unique(shingles[often], return_counts=True)
    return values[counts >= BATCH_SHARED]


def _pack(bucket: np.ndarray, keys: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> Iterator[dict]:
    """One row for each bucket; a set's shingles follow each other and its key is kept once."""
    order = np.argsort(bucket, kind="stable")
    bucket, keys, sizes, shingles = bucket[order], keys[order], sizes[order], shingles[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(bucket)]):
        first = a + np.flatnonzero(np.concatenate([[True], keys[a + 1:b] != keys[a:b - 1]]))
        yield {"bucket": int(bucket[a]), "sets": keys[first].tobytes(), "sizes": sizes[first].tobytes(),
               "counts": np.diff(first, append=b).astype(np.int32).tobytes(), "shingles": shingles[a:b].tobytes()}


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
    counts = read("counts", np.int32)
    return np.repeat(read("sets", np.int64), counts), np.repeat(read("sizes", np.int32), counts), read("shingles", np.uint64)


def _as_batch(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=pa.schema(
        [("bucket", pa.int32()), *((n, pa.binary()) for n in ("sets", "sizes", "counts", "shingles"))]))


def _range_of(values: np.ndarray, n: int) -> np.ndarray:
    """Bucket 0..n-1 of evenly spread 64-bit values."""
    return ((values >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int32)


def possible_links(docs: DataFrame, firsts: DataFrame, width: int, threshold: float) -> DataFrame:
    """The rows of ``firsts``, one for each class, whose class can have a link.

    None with a link is missing. Shingles and keys are shortened to four bytes, which can only add classes.
    """
    buckets = max(1, math.ceil((firsts.agg(F.sum("n_part")).first()[0] or 0) / BUCKET_PARTS))
    marks = _marks(firsts)
    read = lambda table, name: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=np.uint32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_batches(batches):
            sets = _marked_sets(batch, width, marks)
            if not sets:
                continue
            parts = [_compared_part(s, threshold) for s in sets.values()]
            shingles = np.concatenate(parts)
            owners = np.repeat(np.array(list(sets), dtype=np.int64).astype(np.uint32), [len(p) for p in parts])
            bucket = _range_of(shingles, buckets)
            known = _crowded(shingles)
            if len(known):
                # they meet in any bucket, one for the batch; a marker tells the home bucket
                bucket[np.isin(shingles, known)] = next(iter(sets)) % buckets
                bucket = np.concatenate([bucket, _range_of(known, buckets)])
                shingles, owners = np.concatenate([shingles, known]), np.concatenate([owners, np.zeros(len(known), np.uint32)])
            order = np.argsort(bucket, kind="stable")
            bucket, owners, short = bucket[order], owners[order], (shingles[order] >> np.uint64(16)).astype(np.uint32)
            edges = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
            runs = list(zip(edges, [*edges[1:], len(bucket)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[edges], pa.int32()), *(pa.array([v[a:b].tobytes() for a, b in runs], pa.binary()) for v in (owners, short))],
                ["bucket", "owners", "shingles"])

    def count_shared(table: pa.Table) -> pa.Table:
        owners, shingles = read(table, "owners"), read(table, "shingles")
        _, group, times = np.unique(shingles, return_inverse=True, return_counts=True)
        found, n = np.unique(owners[times[group] > 1], return_counts=True)
        home = (found.astype(np.int64) * buckets >> 32).astype(np.int32)
        edges = np.flatnonzero(np.diff(home, prepend=-1)).tolist()
        runs = list(zip(edges, [*edges[1:], len(home)]))
        return pa.table({"bucket": pa.array(home[edges], pa.int32()),
                         **{c: pa.array([v[a:b].tobytes() for a, b in runs], pa.binary()) for c, v in (("owners", found), ("counts", n.astype(np.uint32)))}})

    def add_up(table: pa.Table) -> pa.Table:
        owners, counts = read(table, "owners"), read(table, "counts")
        found, place = np.unique(owners, return_inverse=True)
        return pa.table({"owner": pa.array(found, pa.int64()), "n": pa.array(np.bincount(place, counts).astype(np.int64))})

    shared = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
              .mapInArrow(deal, "bucket int, owners binary, shingles binary")
              .groupBy("bucket").applyInArrow(count_shared, "bucket int, owners binary, counts binary")
              .groupBy("bucket").applyInArrow(add_up, "owner long, n long"))
    return (firsts.withColumn("owner", F.col("set_key").bitwiseAND(F.lit(0xFFFFFFFF))).join(shared, "owner", "left")
            .filter("needed <= 0 or n >= needed").select(firsts.columns))


def shared_shingles(docs: DataFrame, possible: DataFrame, width: int, threshold: float) -> DataFrame:
    """``(set_key, n, shingles)``: the shared shingles of each ``possible`` class that still can have a link, in the global order.

    Frequent shingles come last, by the steps of FREQUENT. How frequent one is is decided for all documents
    alike: where all its occurrences meet, or by a marker from any batch that was full of it.
    """
    buckets = max(1, math.ceil((possible.agg(F.sum("n_shingles")).first()[0] or 0) / BUCKET_SHINGLES))
    marks = _marks(possible)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _text_batches(batches):
            sets = _marked_sets(batch, width, marks)
            if not sets:
                continue
            lengths = np.array([len(s) for s in sets.values()], dtype=np.int32)
            shingles = np.concatenate(list(sets.values()))
            keys, sizes = np.repeat(np.array(list(sets), dtype=np.int64), lengths), np.repeat(lengths, lengths)
            known = _crowded(shingles)
            bucket = _range_of(shingles, buckets)
            if len(known):
                # known shared shingles go to any bucket and pass through; a marker (size 0) tells the home bucket
                passed = np.isin(shingles, known)
                bucket[passed] = _range_of(keys[passed].view(np.uint64), buckets)
                sizes = np.where(passed, -sizes, sizes)
                bucket = np.concatenate([bucket, _range_of(known, buckets)])
                keys, sizes = np.concatenate([keys, np.zeros(len(known), np.int64)]), np.concatenate([sizes, np.zeros(len(known), np.int32)])
                shingles = np.concatenate([shingles, known])
            # sign changes of size within a set start a new run, as the key alone would not tell them apart
            yield from _as_batch(list(_pack(bucket * 2 + (sizes < 0), keys, sizes, shingles))).to_batches()

    def keep_shared(table: pa.Table) -> pa.Table:
        keys, sizes, shingles = _unpack(table)
        own = sizes >= 0
        order = np.argsort(shingles[own], kind="stable")
        k, n, s = keys[own][order], sizes[own][order], shingles[own][order]
        new = np.diff(s, prepend=~s[:1]) != 0
        group = np.cumsum(new) - 1
        shared = np.zeros(len(s), dtype=bool)
        shared[group[1:][~new[1:] & (k[1:] != k[:-1])]] = True
        level = np.searchsorted(FREQUENT, np.bincount(group, minlength=len(s)), side="right")
        level[group[n == 0]] = len(FREQUENT)
        shared |= level == len(FREQUENT)
        keep = shared[group] & (n > 0)
        keys = np.concatenate([k[keep], keys[~own]])
        sizes = np.concatenate([n[keep], -sizes[~own]])
        level = np.concatenate([level[group][keep], np.full((~own).sum(), len(FREQUENT))])
        shingles = np.concatenate([s[keep], shingles[~own]]) >> np.uint64(3) | level.astype(np.uint64) << np.uint64(61)
        order = np.argsort(keys, kind="stable")
        keys, sizes, shingles = keys[order], sizes[order], shingles[order]
        return _as_batch(list(_pack(_range_of(keys.view(np.uint64), buckets), keys, sizes, shingles)))

    def gather(table: pa.Table) -> pa.Table:
        keys, sizes, shingles = _unpack(table)
        order = np.lexsort((shingles, keys))
        keys, sizes, shingles = keys[order], sizes[order], shingles[order]
        first = np.ones(len(keys), dtype=bool)
        first[1:] = (keys[1:] != keys[:-1]) | (shingles[1:] != shingles[:-1])
        keys, sizes, shingles = keys[first], sizes[first], shingles[first]
        edges = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        ends = np.append(edges[1:], len(keys)).astype(np.int64)
        rows = [(int(keys[a]), int(sizes[a]), shingles[a:b].view(np.int64)) for a, b in zip(edges.tolist(), ends.tolist())
                if b - a >= least_overlap(int(sizes[a]), threshold)]
        return pa.table({"set_key": pa.array([r[0] for r in rows], pa.int64()), "n": pa.array([r[1] for r in rows], pa.int64()),
                         "shingles": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(deal, _PACKED)
            .withColumn("bucket", F.expr("bucket div 2").cast("int"))
            .groupBy("bucket").applyInArrow(keep_shared, _PACKED)
            .groupBy("bucket").applyInArrow(gather, "set_key long, n long, shingles array<long>"))


def least_overlap(n: int, threshold: float) -> int:
    """Fewest shingles that a set of n shares with any set similar to it."""
    return math.ceil(round(threshold * n, 9))


def _link_finder(threshold: float):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        """Links of a block that join classes not yet connected.

        Classes of equal ``known`` are connected already. With two sides, only links between them count.
        """
        keys, sizes, asked, side = (block[c].to_numpy() for c in ("set_key", "n", "matches", "side"))
        known = np.unique(block["known"].to_numpy(), return_inverse=True)[1]
        across = side.min() != side.max()
        sets = [frozenset(s.tolist()) for s in block["shingles"]]
        shortest = [len(s) - least_overlap(int(n), threshold) for s, n in zip(sets, sizes)]
        found = []
        for level in np.unique(asked).tolist():
            # prefixes for this many matches, of all classes that were given at least so many
            index: dict[int, list[int]] = {}
            prefixes = {i: block["shingles"].iat[i][:shortest[i] + level].tolist() for i in np.flatnonzero(asked >= level).tolist()}
            for i, prefix in prefixes.items():
                for shingle in prefix:
                    index.setdefault(shingle, []).append(i)
            listed = {s: np.array(v) for s, v in index.items() if len(v) > 1}
            for i, prefix in prefixes.items():
                lists = [listed[s] for s in prefix if s in listed]
                if not lists:
                    continue
                times = np.bincount(np.concatenate(lists), minlength=i)[:i]
                wanted = (times >= level) & (np.minimum(asked[:i], asked[i]) == level) & (known[:i] != known[i])
                if across:
                    wanted &= side[:i] != side[i]
                left = np.flatnonzero(wanted)
                while len(left):
                    j, left = left[0], left[1:]
                    both = len(sets[i] & sets[j])
                    if both >= round(threshold * (sizes[i] + sizes[j] - both), 9):
                        found.append((keys[i], keys[j]))
                        known[known == known[j]] = known[i]
                        left = left[known[left] != known[i]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _compare(shared: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between classes that have a place in common."""
    matches = F.least(1 + F.floor(F.log2("cost")), F.lit(MOST_MATCHES), F.ceil(F.round(F.lit(threshold) * F.col("n"), 9)))
    return (shared.join(placed, "set_key").withColumn("matches", matches.cast("int"))
            .withColumn("place", F.explode("places"))
            .select("grp", "place.*", "side", "known", "set_key", "n", "matches", "shingles")
            .groupBy("grp", "low", "high").applyInPandas(_link_finder(threshold), "a long, b long"))


def _places(others: Column, own: Column | None = None) -> Column:
    """Where a class goes: to each of the blocks, or to each pair of its own block with one of them."""
    pair = lambda x: F.struct(F.least(x, x if own is None else own).alias("low"), F.greatest(x, x if own is None else own).alias("high"))
    return F.transform(others, pair)


def similar_components(shared: DataFrame, threshold: float) -> DataFrame:
    """``(node, component)`` of the classes that have a link."""
    shortest = (F.size("shingles") - F.ceil(F.round(F.lit(threshold) * F.col("n"), 9)) + 1).cast("int")
    prefixes = shared.select("set_key", F.explode(F.slice("shingles", 1, shortest)).alias("shingle"))
    crowd = prefixes.groupBy("shingle").agg(F.count("*").alias("n"), F.min("set_key").alias("first")).filter("n > 1")
    met = (join_summary(prefixes, crowd, "shingle", shared.agg(F.sum(shortest)).first()[0] or 0)
           .groupBy("set_key", "first").agg(F.sum("n").alias("cost"), F.count("*").alias("k")).checkpoint())
    groups = connected_components(met.select(F.col("set_key").alias("a"), F.col("first").alias("b")))
    groups = groups.select(F.col("node").alias("set_key"), F.col("component").alias("grp")).checkpoint()
    total = groups.count()
    costs = met.groupBy("set_key").agg((F.sum("cost") / F.sum("k")).alias("cost"))
    members = (join_summary(groups, groups.groupBy("grp").agg(F.count("*").alias("n")), "grp", total)
               .withColumnRenamed("n", "members").join(costs, "set_key"))

    # Small groups share a task. Each block of a large group also gets the group's pivots, which connect the blocks.
    draw = lambda n, seed=0: F.pmod(F.xxhash64("set_key", F.lit(seed)), n).cast("int")
    blocks = F.ceil(F.col("members") / BLOCK)
    large = F.col("members") > BLOCK
    block = F.when(~large, F.array(F.lit(-1))).when(draw(F.col("members"), 1) < PIVOTS, F.sequence(F.lit(0), blocks.cast("int") - 1)).otherwise(F.array(draw(blocks)))
    grp = F.when(large, F.col("grp")).otherwise(F.pmod(F.xxhash64("grp"), F.lit(max(1, math.ceil(total / BLOCK)))))
    first = _compare(shared, members.select("set_key", grp.alias("grp"), "cost", F.lit(0).alias("side"), F.col("set_key").alias("known"),
                                            _places(block).alias("places")), threshold)
    near = connected_components(first).checkpoint()

    # What is still apart in a large group is compared with all of it; its largest component isn't compared with itself.
    rest = (members.filter(large).join(near.withColumnRenamed("node", "set_key"), "set_key", "left")
            .withColumn("known", F.coalesce("component", "set_key")).drop("component"))
    apart = (rest.groupBy("grp", "known").agg(F.count("*").alias("n"))
             .groupBy("grp").agg(F.sum("n").alias("n"), F.max(F.struct("n", "known")).alias("most"))
             .filter("n > most.n").checkpoint())
    if apart.isEmpty():
        return near
    rest = join_summary(rest, apart, "grp", total)
    minor, major = (F.ceil(n / BLOCK).cast("int") for n in (F.col("n") - F.col("most.n"), F.col("most.n")))
    is_major = F.col("known") == F.col("most.known")
    side = F.when(is_major, minor + draw(major)).otherwise(draw(minor))
    others = F.sequence(F.lit(0), F.when(is_major, minor - 1).otherwise(minor + major - 1))
    second = _compare(shared, rest.select("set_key", "grp", "cost", side.alias("side"), "known", _places(others, side).alias("places")), threshold)
    return connected_components(second.union(near.select("node", "component")))


def similarity_join(docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links reach. Rows without words link with
    nothing and keep their own id; repeated rows are all returned; a null ``doc_id`` takes part and
    gets the component of its text. Other columns are ignored. An empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    classes = shingle_classes(docs, width, threshold).checkpoint()
    firsts = (classes.filter("set_key is not null").groupBy("set_key")
              .agg(F.min("doc_id").alias("lowest"), *(F.max(c).alias(c) for c in ("n_shingles", "n_part", "needed"))).checkpoint())
    possible = possible_links(docs, firsts, width, threshold).checkpoint()
    shared = shared_shingles(docs, possible, width, threshold).checkpoint()
    near = similar_components(shared, threshold)
    joined = firsts.join(near, firsts.set_key == near.node, "left").select("set_key", "lowest", F.coalesce("component", "set_key").alias("component"))
    least = joined.groupBy("component").agg(F.min("lowest").alias("component_id"))
    ids = joined.join(least, "component").select("set_key", "component_id")
    return (classes.join(ids, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
