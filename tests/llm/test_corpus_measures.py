"""Token counts, importance resampling and the filter audit against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece

from trafficscope.llm import token_counts
from trafficscope.llm.filter_audit import Diagram, audit_filters, neighbour_swaps
from trafficscope.llm.importance_resampling import resample, span_checksums

LONG = "Word " * 30_000 + "x" * 5_000
TEXTS = [None, "", " ", "  two  spaces ", "line\n\nbreaks\t", "▁ a▁b", "<s> ½ 汉字 😀 é", "x" * 200 + " y", "the cat sat on the mat, the cat", LONG]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows and texts, null ids, parts and texts, and columns that clash with names used inside."""
    pick = random.Random(4)
    words = ["the", "a", "Cat", "DOG", "b2", "c#", "naïve", "x|y", "and", "of"] + [f"w{k}" for k in range(400)]
    prose = [" ".join(pick.choices(words, k=pick.choice((5, 19, 20, 60, 99, 100, 150, 300)))) for _ in range(60)]
    texts = [*TEXTS, *prose, *prose[:9], prose[3].upper()]
    rows = [(k, t, pick.choice(("en", "de", None, "")), "token", 5) for k, t in enumerate(texts)]
    rows += [rows[12], rows[12], (None, prose[0], "en", None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, token string, n long")


@pytest.mark.parametrize("most", [token_counts.FREQUENT, 3])
def test_token_counts_match_the_library(docs, most):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = [(r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in docs.collect()]
    found = token_counts.count_tokens(docs, token_counts.read_model(path), most)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    assert token_counts.count_tokens(docs.limit(0), token_counts.read_model(path)).collect() == []


def test_pre_tokens_have_the_pieces_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(1)
    for _ in range(3_000):
        text = "".join(pick.choices([" ", "  ", "a", "th", " the", ". ", "\n", "▁", "é", "汉", "23", "\t", "\0", "<s>"], k=pick.randint(0, 14)))
        assert sum(token_counts.piece_counts(library, token_counts.pre_tokens(text))) == len(library.encode(text))


def test_checksums_of_spans():
    data, pick = np.frombuffer(random.Random(2).randbytes(5_000), np.uint8), random.Random(3)
    starts = np.array([pick.randint(0, 4_000) for _ in range(500)])
    ends = starts + np.array([pick.choice([1, 2, 63, 64, 65, 128, 129, 900]) for _ in starts])
    assert span_checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def plain_features(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_matches_a_plain_version(spark, docs):
    target = spark.createDataFrame([(1, "The cat and the naïve DOG w1 w2 w3"), (2, None)], "item_id long, text string")
    rows = [(r.doc_id, *plain_features(r.text)) for r in docs.collect()]
    bulk, wanted = np.zeros(10_000, int), np.zeros(10_000, int)
    for _, _, buckets in rows:
        np.add.at(bulk, buckets, 1)
    np.add.at(wanted, plain_features("The cat and the naïve DOG w1 w2 w3")[1], 1)
    gain = [math.floor(1000 * math.log((t + 1) * (bulk.sum() + 10_000) / ((s + 1) * (wanted.sum() + 10_000)))) for s, t in zip(bulk, wanted)]
    scored = []
    for doc_id, words, buckets in rows:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        scored.append((words, (doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))))
    fit = sorted((r for words, r in scored if words >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = len(fit) * 25 // 100
    expected = [(*r, k + 1 if k < drawn else None) for k, r in enumerate(fit)] + [(*r, None) for words, r in scored if words < 20]
    assert sorted(map(tuple, resample(docs, target, percent=25).collect()), key=repr) == sorted(expected, key=repr)
    assert resample(docs.limit(0), target).collect() == []
    assert {r.rank for r in resample(docs, target.limit(0), percent=0).collect()} == {None}


def test_swaps_reach_every_order_once():
    order, seen = list("ABCDE"), {"ABCDE"}
    for place in neighbour_swaps(5):
        order[place], order[place + 1] = order[place + 1], order[place]
        seen.add("".join(order))
    assert len(seen) == 120 == len(list(neighbour_swaps(5))) + 1


def test_swapping_levels_keeps_the_counts():
    pick = random.Random(5)
    diagram = Diagram({mask: (pick.randint(0, 3),) for mask in range(32)})
    before = {name: only for name, _, _, only in diagram.steps()}
    for place in (0, 3, 1, 2, 0):
        diagram.swap(place)
        assert {name: only for name, _, _, only in diagram.steps()} == before


def test_audit_matches_a_plain_version(spark, docs):
    labels = spark.createDataFrame([(k, k % 2, int(k % 5 == 0)) for k in range(60)] + [(12, 0, 1), (None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    good = {r.doc_id for r in labels.collect() if r.quality == 1 and r.doc_id is not None}
    toxic = {r.doc_id for r in labels.collect() if r.toxic == 1 and r.doc_id is not None}
    rows = [(-1 if r.doc_id is None else r.doc_id, r.text or "", r.lang or "") for r in docs.collect()]
    first = {}
    for doc_id, text, _ in rows:
        first[text] = min(doc_id, first.get(text, doc_id))
    failed = []
    for doc_id, text, part in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search("[#$%&*|]", text)), doc_id > first[text])
        failed.append((part, {f for f, no in zip("ABCDE", checks) if no}, doc_id))
    expected = []
    for part in {p for p, _, _ in failed}:
        own, steps, removed_by = [(f, d) for p, f, d in failed if p == part], [], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(f, d) for f, d in left if name in f]
                left = [(f, d) for f, d in left if name not in f]
                removed_by[name] += len(gone)
                steps.append((name, part, "".join(order), step, len(left), len(gone), sum(name in f for f, _ in own) - len(gone),
                              sum(f == {name} for f, _ in own), sum(d in good for _, d in gone), sum(d in toxic for _, d in gone)))
        expected += [(*s[1:], removed_by[s[0]]) for s in steps]
    assert sorted(map(tuple, audit_filters(docs, labels).collect())) == sorted(expected)
    assert audit_filters(docs.limit(0), labels).collect() == []
