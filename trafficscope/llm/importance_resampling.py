"""Draws the documents whose word n-grams look most like those of a target corpus.

Every run of one to three words is a feature, hashed into a bucket by its CRC-32. The gain of a bucket
says how much more frequent it is in the target than in the documents; a document's weight is the sum
over its features. Adding Gumbel noise to the weights and taking the highest scores draws documents
without replacement in proportion to their importance.

CRC-32 is linear: a feature's checksum is the XOR of one table entry per byte, chosen by the byte and
its distance from the end, and a constant for the length. So the checksums of all features of many texts
come from one table look-up and one ``bitwise_xor.reduceat``. Longer spans are cut into blocks, which are
folded into one another.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.operators.ranking import rank_rows
from trafficscope.session import shared_root

LONGEST_RUN = 3
BUCKETS = 10_000
LEAST_WORDS = 20
#: Bytes of a span that the table covers at once.
BLOCK = 64
#: Small enough for the arrays of a piece to stay in a processor's cache.
BLOCKS_AT_ONCE = 8_192
BYTES_AT_ONCE = 1 << 20
_ALL = np.uint32(0xFFFFFFFF)


def _position_table() -> np.ndarray:
    """``table[d, b]``: what byte ``b`` adds to a checksum at distance ``d`` from the end."""
    table = np.zeros((BLOCK, 256), np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for d in range(1, BLOCK):
        table[d] = table[d - 1] >> np.uint32(8) ^ table[0][table[d - 1] & np.uint32(255)]
    return table


_TABLE = _position_table()
#: State after so many zero bytes, from which the checksum of any span of that length starts.
_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32) ^ _ALL


def _past_block(state: np.ndarray) -> np.ndarray:
    """Each state after BLOCK more zero bytes."""
    return np.bitwise_xor.reduce([_TABLE[BLOCK - 1 - k][state >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``data[start:end]``; spans are not empty and may overlap."""
    blocks = (ends - starts + BLOCK - 1) // BLOCK
    last = np.cumsum(blocks)
    # blocks are counted from the end of a span, so that only its first one may be shorter
    right = np.repeat(ends, blocks) - (np.repeat(last, blocks) - 1 - np.arange(last[-1] if len(last) else 0)) * BLOCK
    left = np.maximum(right - BLOCK, np.repeat(starts, blocks))
    parts = np.zeros(len(right), np.uint32)
    for at in range(0, len(right), BLOCKS_AT_ONCE):
        a, b = left[at:at + BLOCKS_AT_ONCE], right[at:at + BLOCKS_AT_ONCE]
        size = b - a
        begin = np.cumsum(size) - size
        place = np.arange(begin[-1] + size[-1])
        byte = data[place + np.repeat(a - begin, size)]
        parts[at:at + BLOCKS_AT_ONCE] = np.bitwise_xor.reduceat(_TABLE.ravel()[(np.repeat(begin + size - 1, size) - place) * 256 + byte], begin)
    first = last - blocks
    state = _LENGTH[right[first] - left[first]] ^ parts[first]
    longer, k = np.flatnonzero(blocks > 1), 1
    while len(longer):
        state[longer] = _past_block(state[longer]) ^ parts[first[longer] + k]
        k += 1
        longer = longer[blocks[longer] > k]
    return state ^ _ALL


_BYTE = np.zeros(256, np.uint8)
_BYTE[48:58], _BYTE[97:123], _BYTE[128:] = np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)
_BYTE[65:91] = _BYTE[97:123]


def features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(owner, n_words, buckets)`` of all features of some texts at a time.

    ``owner`` gives the text of each feature, ``n_words`` is how many words its run has. Words are
    runs of ASCII letters and digits and all other characters above them, with A-Z lower-cased.
    """
    raw = "\n".join(t or "" for t in texts).encode("utf-8", "replace")
    data = _BYTE[np.frombuffer(raw + b"\n", np.uint8)]
    inside = data > 0
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edge[::2], edge[1::2]
    bounds = np.cumsum([len((t or "").encode("utf-8", "replace")) + 1 for t in texts])
    owner = np.searchsorted(bounds, start, side="right")
    # one space after each word, and nothing else between words
    inside[end] = True
    data = np.where(data > 0, data, np.uint8(32))[inside]
    end = np.cumsum(end - start + 1) - 1
    start = end - np.diff(end, prepend=-1) + 1
    for n in range(1, LONGEST_RUN + 1):
        whole = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:])
        if len(whole):
            yield owner[whole], np.full(len(whole), n), span_checksums(data, start[whole], end[whole + n - 1]) % BUCKETS


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of about BYTES_AT_ONCE of text (the last column) at a time, and one longer text at least."""
    for batch in batches:
        sizes = np.cumsum([len(t or "") for t in batch.column(batch.num_columns - 1).to_pylist()])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BYTES_AT_ONCE)))
            yield batch.slice(at, to - at)
            at = to


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts(text)`` each bucket holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in _groups(batches):
            for _, _, buckets in features(part.column(0).to_pylist()):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    found = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in found.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed share in the target to that in the documents, in thousandths."""
    total, wanted = int(docs.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * total / ((s + 1) * wanted))) for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for each row of ``docs(doc_id, text)``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _groups(batches):
            sums = np.zeros((3, part.num_rows), np.int64)
            for owner, n, buckets in features(part.column(1).to_pylist()):
                found = np.bincount(owner, minlength=part.num_rows)
                sums[0] += found if n[0] == 1 else 0
                sums[1] += found
                edge = np.flatnonzero(np.diff(owner, prepend=-1))
                sums[2][owner[edge]] += np.add.reduceat(shared.value[buckets], edge)
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Repeatable Gumbel noise of each ``doc_id``, in thousandths; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(draw)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for each row of ``docs(doc_id, text)``.

    Of the documents with LEAST_WORDS words or more, ``percent`` in a hundred (rounded down) are drawn, by
    the highest scores and then the smallest ids; they have a ``rank`` from 1. All others have none.
    Null and empty texts have no features and weigh 0. Repeated rows count as documents of their own.
    Other columns are ignored; an empty target gives every document nearly the same preference.
    """
    shared_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = document_weights(docs, gains).withColumn("score", F.col("weight") + noise(seed)).checkpoint()
    fit = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(fit).count() * percent // 100
    ranked = rank_rows(scored.where(fit), [F.desc("score"), F.asc("doc_id")], dtype="long")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
            .union(scored.where(~fit).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long"))))
