"""Token counts of documents for a byte-pair vocabulary, without encoding any document.

Merges of a word-boundary vocabulary never cross from a word into the space that follows it, so a
text falls apart into pre-tokens whose pieces can be counted alone. Each distinct pre-token is counted
once and joined to the pre-token frequencies of the documents; a document's count is the sum of
frequency times pieces. Token ids are never built.

The join is done in two ways, by how frequent a pre-token is. The most frequent ones, which make up
nearly all of a text, are looked up in a broadcast table of at most ``FREQUENT`` entries. All others are
shuffled and joined, which is little data and has no hot key, as the frequent ones are gone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.session import shuffle_width

#: Entries of the broadcast table, each of at most LONGEST characters.
FREQUENT = 200_000
#: Longer pre-tokens hardly repeat and are counted where they stand.
LONGEST = 64
#: A pre-token can be frequent only if one task at least has seen it so often.
LEAST_SEEN = 3
ROWS_AT_ONCE, KEPT = 1_000, 500_000
_SPACED = re.compile(r" +[^ ]*")
#: Starts the join key of rows without a pre-token; it stands for a space in the vocabulary, so no pre-token holds it.
_SPACE = "▁"
_SALTS = 4_096


def read_model(path: str) -> bytes:
    """The vocabulary file, read where the job is planned and then sent to the tasks.

    Raises ValueError if its pieces can't be counted by pre-token.
    """
    with open(path, "rb") as file:
        content = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if model.normalize(" a  ﬁ ") != "▁▁a▁▁ﬁ▁" or any(re.search("[^▁]▁", p) for p in pieces):
        raise ValueError("only vocabularies that keep texts as they are and have no piece across words are supported")
    return content


def pre_tokens(text: str | None) -> list[str]:
    """The pre-tokens of a text, each without the space before it.

    Further spaces before a word belong to its pre-token, as they may share pieces. A null or empty
    text has none.
    """
    if not text:
        return []
    text = text.replace(_SPACE, " ")
    if "  " not in text and text[0] != " " and text[-1] != " ":
        return text.split(" ")
    return [t[1:] for t in _SPACED.findall(f" {text}")]


def piece_counts(model: sentencepiece.SentencePieceProcessor, tokens: list[str]) -> list[int]:
    """Pieces of each pre-token; the model puts back the space that :func:`pre_tokens` took away."""
    return [len(ids) or 1 for ids in model.encode(tokens, num_threads=1)]


def _in_tasks(frame: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """``work`` over the rows of each task, ROWS_AT_ONCE at a time; it yields columns by name."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))
        yield from map(pa.RecordBatch.from_pydict, work(parts))

    return frame.mapInArrow(apply, schema)


def _counted(tokens: DataFrame, model: Broadcast) -> DataFrame:
    """``(token, pieces)`` for each row of ``tokens(token)``."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for part in parts:
            yield {"token": part.column(0), "pieces": pa.array(piece_counts(processor, part.column(0).to_pylist()), pa.int64())}

    return _in_tasks(tokens, count, "token string, pieces long")


def _frequent(texts: DataFrame, model: Broadcast, most: int) -> dict[str, int]:
    """Pieces of the ``most`` most frequent pre-tokens."""
    def often(found: Counter[str]) -> dict:
        kept = {t: n for t, n in found.items() if n >= LEAST_SEEN and len(t) <= LONGEST}
        return {"token": pa.array(list(kept), pa.string()), "n": pa.array(list(kept.values()), pa.int64())}

    def seen(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        found: Counter[str] = Counter()
        for part in parts:
            for text in part.column(0).to_pylist():
                found.update(pre_tokens(text))
            if len(found) > KEPT:
                yield often(found)
                found.clear()
        yield often(found)

    counts = _in_tasks(texts.select("text"), seen, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(most).select("token")
    return {r.token: r.pieces for r in _counted(top, model).collect()}


def count_tokens(docs: DataFrame, model: bytes, most: int = FREQUENT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for each row of ``docs(doc_id, text)``, by a vocabulary of :func:`read_model`.

    Null and empty texts have no bytes and no tokens. Repeated rows each give a row, null ids stay, and
    other columns are ignored. ``most`` sets the size of the broadcast table and doesn't change the result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = spark.sparkContext.broadcast(model)
    known = spark.sparkContext.broadcast(_frequent(texts, shared, most))

    def frequencies(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """A row for each rare pre-token of a document. The first also has the document's size and the tokens
        known without a join; if there is no rare pre-token, it has one of several keys without pieces."""
        processor, pieces = sentencepiece.SentencePieceProcessor(model_proto=shared.value), known.value
        for part in parts:
            rows, tokens, times, sizes, sums = [], [], [], [], []
            for row, (text, key, size) in enumerate(zip(*(part.column(c).to_pylist() for c in ("text", "text_key", "n_bytes")))):
                total, before = 0, len(tokens)
                for token, n in Counter(pre_tokens(text)).items():
                    if (own := pieces.get(token)) is not None:
                        total += own * n
                    elif len(token) > LONGEST:
                        total += piece_counts(processor, [token])[0] * n
                    else:
                        tokens.append(token)
                        times.append(n)
                if len(tokens) == before:
                    tokens.append(f"{_SPACE}{key % _SALTS}")
                    times.append(0)
                new = len(tokens) - before
                rows += [row] * new
                sizes += [size] + [None] * (new - 1)
                sums += [total] + [0] * (new - 1)
            at = pa.array(rows, pa.int64())
            yield {"doc_id": part.column("doc_id").take(at), "text_key": part.column("text_key").take(at), "token": pa.array(tokens, pa.string()),
                   "times": pa.array(times, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()), "known": pa.array(sums, pa.int64())}

    kind = texts.schema["doc_id"].dataType.simpleString()
    keyed = texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length("text").cast("long").alias("n_bytes"), "text")
    found = (_in_tasks(keyed, frequencies, f"doc_id {kind}, text_key long, token string, times long, n_bytes long, known long")
             .where("token is not null").repartition(shuffle_width(spark), "token"))
    # one scan and shuffle give both sides of the join, as long as both use the same columns
    distinct = found.groupBy("token").agg(F.max(F.hash(*found.columns)).alias("_")).where("_ is not null").select("token")
    joined = found.join(_counted(distinct, shared), "token")
    # equal rows are summed up together and then dealt out again
    sums = joined.groupBy("doc_id", "text_key").agg(F.max("n_bytes").alias("n_bytes"), F.count("n_bytes").alias("rows"),
                                                    F.sum(F.col("known") + F.col("times") * F.col("pieces")).alias("tokens"))
    return sums.select("doc_id", "n_bytes", F.expr("tokens div rows").alias("n_tokens"), F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_")).drop("_")
