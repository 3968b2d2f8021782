"""Information-theoretic sanitisation of personal data.

Four kinds of protected entities are found by pattern: e-mail addresses, IP addresses, payment
cards and phone numbers. Removing them isn't enough if a word of the same text gives them away, such
as an unusual name that only ever occurs with one phone number. So the corpus tells how much of an
entity's information each term reveals:

    disclosure(term, entity) = PMI(term; entity) / -log p(entity) * texts / (texts + DOUBT)

The first part is 1 if the term never occurs without the entity and 0 if it is independent; all its
counts are rows, copies included. The second part trusts few observations less: ``texts`` are the
different texts that hold both, so that ordinary words of a copied text stay. Terms above one
threshold are generalised to a placeholder, those above a higher one are removed, wherever they
stand in the texts that hold the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficscope.llm.word_hashes import word_hashes
from trafficscope.session import shared_root

KINDS = ("email", "ip", "card", "phone", "general", "removed")
GENERALISE_FROM, REMOVE_FROM = 0.75, 0.9
#: Observations against a disclosure that are assumed beforehand.
DOUBT = 0.5
ROWS_AT_ONCE = 1_000
COUNTS_AT_ONCE = 2_000_000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_SCAN = ("doc_id long, text_key long, spans array<struct<kind:string,start:int,end:int>>, "
         "entities array<long>, terms array<struct<term:long,start:int,end:int>>")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Walks back from each @, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def protected_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, kind number, end)`` of every protected entity, in order."""
    if not text:
        return []
    out = [(a, 0, b) for a, b in _emails(text)]
    out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := digits(m)) <= 19 and _luhn(d)]
    out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(out)


def _entities(text: str, spans: list[tuple[int, int, str]]) -> list[int]:
    """Hashes of the different entities; the way a number is written doesn't matter."""
    values = {f"{kind}:{re.sub('[^0-9]', '', text[a:b]) if kind > 1 else text[a:b].lower()}" for a, kind, b in spans}
    return [int.from_bytes(word_hashes([v])[0][:1].tobytes(), "little", signed=True) for v in sorted(values)]


def _terms(text: str, spans: list[tuple[int, int, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every term; one inside a protected entity starts at -1."""
    places = np.array([m.span() for m in _TERM.finditer(text)], dtype=np.int32).reshape(-1, 2)
    covered = np.zeros(len(text) + 1, dtype=np.int32)
    for a, _, b in spans:
        covered[a + 1:b + 1] = 1
    covered = np.cumsum(covered)
    start, end = places.T
    return word_hashes([text], plain_terms=True)[0].view(np.int64), np.where(covered[end] > covered[start], np.int32(-1), start), end


def scan_entities(docs: DataFrame) -> DataFrame:
    """Protected entities for each row of ``docs(doc_id, text)``, and all terms of the texts that hold any."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        none = (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                texts = rows.column(2).to_pylist()
                found = [protected_spans(t) for t in texts]
                terms = [_terms(t, s) if s else none for t, s in zip(texts, found)]
                offsets = np.cumsum([0, *(len(t[0]) for t in terms)]).astype(np.int32)
                flat = pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in zip(*terms)], ["term", "start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1),
                     pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in s] for s in found], pa.list_(kinds)),
                     pa.array([_entities(t, s) if s else [] for t, s in zip(texts, found)], pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(pa.array(offsets), flat)],
                    ["doc_id", "text_key", "spans", "entities", "terms"])

    return docs.select(F.col("doc_id").cast("long"), text_key(), F.col("text").cast("string")).mapInArrow(scan, _SCAN)


def text_key():
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``(term, documents)``: in how many rows each term of the corpus occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            terms, place = np.unique(np.concatenate([t for t, _ in parts]), return_inverse=True)
            return terms, np.bincount(place, weights=np.concatenate([n for _, n in parts]), minlength=len(terms)).astype(np.int64)

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                words, offsets = word_hashes(batch.column(0).slice(at, ROWS_AT_ONCE).to_pylist(), plain_terms=True)
                own = [np.unique(words[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) if b > a]
                if own:
                    held.append(np.unique(np.concatenate(own), return_counts=True))
            if sum(len(t) for t, _ in held) > COUNTS_AT_ONCE:
                held = [merged(held)]
                if len(held[0][0]) > COUNTS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["term", "n"])
                    held = []
        if held:
            terms, n = merged(held)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("documents")))


def disclosures(texts: DataFrame, frequencies: DataFrame, rows: int) -> DataFrame:
    """``(entity, term, disclosure)`` of the terms that can reach a threshold.

    ``texts(text_key, copies, entities, terms)`` are the different texts that hold an entity.
    """
    trust = lambda n: n / (n + DOUBT)
    holders = texts.select("text_key", "copies", F.explode("entities").alias("entity"))
    # no term scores more than the trust in all texts of its entity
    known = (holders.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.count("*").alias("n"))
             .filter(trust(F.col("n")) >= GENERALISE_FROM).drop("n"))
    both = (holders.join(known.select("entity"), "entity").join(texts.select("text_key", F.array_distinct("terms.term").alias("terms")), "text_key")
            .select("entity", "copies", F.explode("terms").alias("term"))
            .groupBy("entity", "term").agg(F.sum("copies").alias("n_both"), F.count("*").alias("n"))
            .filter(trust(F.col("n")) >= GENERALISE_FROM))
    share = 1 - F.log(F.col("documents") / F.col("n_both")) / F.log(F.greatest(F.lit(2.0), F.lit(float(rows)) / F.col("n_entity")))
    return both.join(known, "entity").join(frequencies, "term").select("entity", "term", (share * trust(F.col("n"))).alias("disclosure"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, spans)`` for every row of ``docs(doc_id, text)``.

    ``spans`` lists (kind, start, end) by start and then kind, in code points with an exclusive end.
    A null or empty text has none. Rows with equal texts have equal spans, whatever their ids.
    """
    shared_root(docs.sparkSession)
    scanned = scan_entities(docs).checkpoint()
    rows = scanned.count()
    texts = (scanned.filter(F.size("entities") > 0).groupBy("text_key")
             .agg(F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("terms").alias("terms")))
    telling = disclosures(texts, term_frequencies(docs), rows).filter(F.col("disclosure") >= GENERALISE_FROM)
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, "removed").otherwise("general").alias("kind")
    told = (texts.select("text_key", F.explode("entities").alias("entity")).join(telling, "entity")
            .groupBy("text_key", "term").agg(F.max("disclosure").alias("disclosure")))
    places = texts.select("text_key", F.explode("terms").alias("t")).select("text_key", "t.*").filter("start >= 0")
    added = (places.join(told, ["text_key", "term"])
             .groupBy("text_key").agg(F.collect_list(F.struct(kind, "start", "end")).alias("added")))
    order = F.array(*map(F.lit, KINDS))
    key = lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("k"), s["end"].alias("end"))
    every = F.array_sort(F.transform(F.concat("spans", F.coalesce("added", F.array())), key))
    return (scanned.select("doc_id", "text_key", "spans").join(added, "text_key", "left")
            .select("doc_id", "text_key", F.transform(every, lambda s: F.struct(
                F.element_at(order, s["k"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")))


def redact(text: str | None, spans: list[dict] | None) -> str | None:
    """The text with every span replaced by its kind in brackets; removed terms leave nothing."""
    if text is None or not spans:
        return text
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], "" if s["kind"] == "removed" else "[TERM]" if s["kind"] == "general" else f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with its personal data and telling terms replaced in ``text``; all else stays."""
    found = personal_data(docs).filter(F.size("spans") > 0).select("text_key", "spans").dropDuplicates(["text_key"])
    columns = docs.columns
    place = columns.index("text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                texts = [redact(t, s) for t, s in zip(rows.column(place).to_pylist(), rows.column(len(columns)).to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == place else rows.column(i) for i in range(len(columns))], columns)

    return (docs.join(found, F.xxhash64(docs["text"].cast("string")) == found["text_key"], "left").select(*(docs[f"`{c}`"] for c in columns), found["spans"])
            .mapInArrow(apply, docs.withColumn("text", F.col("text").cast("string")).schema))
