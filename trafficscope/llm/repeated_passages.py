"""Removal of passages that repeat across documents, by hashes of consecutive sentences.

From and up to every sentence a span of several consecutive sentences is hashed. Where sentences are
so long that a passage of PASSAGE_WORDS words may hold no such span, parts of them are hashed too, at
places that the words themselves decide. So any two copies of a passage of that length have a span in
common. Spans with equal hashes are joined over the whole corpus; the first one stays, and text that
any later one covers is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.llm.word_hashes import run_hashes, word_hashes
from trafficscope.operators.membership import keep_likely_partners
from trafficscope.session import shared_root

#: A span is the shortest run from its first or up to its last sentence with at least so many sentences and words.
SPAN_SENTENCES, SPAN_WORDS = 2, 15
#: Every repeated passage of so many words is found.
PASSAGE_WORDS = 50
#: Words in a part of a long sentence; over half a passage, so that neighbouring parts leave no gap.
PART_WORDS = 26
ROWS_AT_ONCE = 1_000
#: Sentence marks of other scripts, which need no space after them.
_MARKS = "\u3002\uff01\uff1f\uff61\u0589\u061f\u06d4\u0964\u0965\u1362\u1367\u104b\u17d4\u17d5"
_SENTENCE = re.compile(rf"[^\s][^\n.!?{_MARKS}]*(?:[.!?]+(?!\s|$)[^\n.!?{_MARKS}]*)*[.!?{_MARKS}]*")
#: Chinese characters and Japanese syllables are written without spaces; each counts as a word.
_UNSPACED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+")
_IS_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])


def _runs(counts: list[int]) -> list[int | None]:
    """For each sentence, the end of the shortest run from it that makes a span."""
    ends, last, words = [], 0, 0
    for first, own in enumerate(counts):
        while last < len(counts) and (last - first < SPAN_SENTENCES or words < SPAN_WORDS):
            words += counts[last]
            last += 1
        ends.append(last if last - first >= SPAN_SENTENCES and words >= SPAN_WORDS else None)
        words -= own
    return ends


def _word_places(text: str, sentences: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; each of ``sentences``, given by their starts, begins a new word."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    filled = ~_IS_SPACE[np.minimum(codes, len(_IS_SPACE) - 1)]
    alone = np.zeros(len(codes) + 1, dtype=bool)
    for m in _HAS_UNSPACED.finditer(text):
        alone[m.start():m.end() + 1] = True
    alone[sentences] = True
    alone[1:-1] |= ~filled[:-1]
    alone[0] = alone[-1] = True
    return np.flatnonzero(filled & alone[:-1]), np.flatnonzero(filled & (alone[1:] | np.append(~filled[1:], True))) + 1


def _parts(hashes: np.ndarray, passages: np.ndarray) -> list[int]:
    """Places in ``hashes`` of the parts that stand for the passages beginning at the words ``passages``.

    Each passage is represented by its part with the lowest hash, wherever else it occurs.
    """
    choice = PASSAGE_WORDS - PART_WORDS + 1
    lowest = passages + choice - 1 - np.lib.stride_tricks.sliding_window_view(hashes, choice)[passages, ::-1].argmin(axis=1)
    ends = np.flatnonzero(np.diff(lowest, append=-1))
    chosen, last, low = [], -1, None
    for passage, place, own in zip(passages[ends].tolist(), lowest[ends].tolist(), hashes[lowest[ends]].tolist()):
        if last < passage or own != low:
            chosen.append(place)
            last, low = place, own
    return chosen


def sentence_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(hash, start, end)`` of every span; case and the kind of white space don't matter."""
    text = text or ""
    split = _WORD.findall if _HAS_UNSPACED.search(text) else str.split
    sentences = [(m.start(), m.end(), split(m[0].lower())) for m in _SENTENCE.finditer(text)]
    if not sentences:
        return []
    counts = [len(s[2]) for s in sentences]
    ends = _runs(counts)
    runs = {(first, end) for first, end in enumerate(ends) if end}
    runs |= {(len(counts) - end, len(counts) - last) for last, end in enumerate(_runs(counts[::-1])) if end}
    begin = np.array([0, *accumulate(counts)])
    words = word_hashes([" ".join([" ".join(s[2]) for s in sentences])])[0]
    first, end = np.array(sorted(runs), dtype=np.int64).reshape(-1, 2).T
    found = run_hashes(words, begin[first], begin[end]).view(np.int64).tolist()
    spans = [(key, sentences[a][0], sentences[b - 1][1]) for key, a, b in zip(found, first.tolist(), end.tolist())]

    # a passage that begins in a sentence holds a whole span if the next sentence's span ends inside it
    after = np.array([begin[-1] if e is None else begin[e] - PASSAGE_WORDS for e in [*ends[1:], None]])
    last = np.minimum(np.minimum(begin[1:] - 1, begin[-1] - PASSAGE_WORDS), after)
    size = np.maximum(last - begin[:-1] + 1, 0)
    if size.any():
        passages = np.arange(size.sum()) + np.repeat(begin[:-1] - (np.cumsum(size) - size), size)
        long = np.flatnonzero(np.diff(begin) >= PASSAGE_WORDS)
        places = np.arange(len(words) - PART_WORDS + 1)
        hashes = run_hashes(words, places, places + PART_WORDS)
        parts = np.unique([*_parts(hashes, passages), *begin[long], *(begin[long + 1] - PART_WORDS)])
        starts, stops = _word_places(text, [s[0] for s in sentences])
        spans += zip(hashes[parts].view(np.int64).tolist(), starts[parts].tolist(), stops[parts + PART_WORDS - 1].tolist())
    return spans


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, start, end)`` of every span that occurred before, in code points.

    Spans are ordered by document id, then place. Rows with the same id and text count as one
    document; a null id comes first.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, keys, texts = (c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)
                rows = [(s[0], i, k, s[1], s[2]) for i, k, t in zip(ids, keys, texts) for s in sentence_spans(t)]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], ["span", "doc_id", "text_key", "start", "end"])

    spans = (docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("text_key"), F.col("text").cast("string"))
             .mapInArrow(find, "span long, doc_id long, text_key long, start int, end int"))
    # kept on the executors' disks while it is read twice; what a lost executor had is computed again
    spans = spans.persist(StorageLevel.DISK_ONLY)
    # tables are written before a join: Spark splits the tasks of a very common span only if both sides are shuffled for it
    shared_root(docs.sparkSession)
    repeated = spans.groupBy("span").count().filter("count > 1").select("span").checkpoint()
    found = spans.join(repeated, "span").checkpoint()
    spans.unpersist()
    place = F.struct("doc_id", "text_key", "start")
    first = found.groupBy("span").agg(F.min(place).alias("first")).checkpoint()
    return found.join(first, "span").filter(~place.eqNullSafe(F.col("first"))).select("doc_id", "text_key", "start", "end")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_removed, text)`` for each row of ``docs(doc_id, text)`` that loses sentences.

    ``n_removed`` counts the characters taken out and ``text`` is what remains. Documents without
    repeated passages, with null or with empty texts aren't returned, as nothing changes in them.
    """
    spans = (repeated_spans(docs).distinct().groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
             .withColumnRenamed("doc_id", "_id"))
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("text_key"))
    # most texts repeat nothing and needn't be shuffled
    changed = keep_likely_partners(keyed, spans, "text_key")
    found = changed.join(spans, (changed.text_key == spans.text_key) & changed.doc_id.eqNullSafe(F.col("_id")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                kept = []
                for text, own in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                    out, free = [], 0
                    for span in own:
                        out.append(text[free:span["start"]] if span["start"] > free else "")
                        free = max(free, span["end"])
                    kept.append("".join([*out, text[free:]]))
                removed = [len(t) - len(k) for t, k in zip(rows.column(1).to_pylist(), kept)]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_removed", "text"])

    return found.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_removed long, text string")
