"""Byte-pair encoding and decoding with a tokenization automaton.

A vocabulary file lists merges in order of priority. Instead of replaying merges inside each
word, they are compiled into a deterministic automaton over tokens: its arcs are the pairs of
tokens that may stand side by side once all merges have been applied. Each merge (u, v) -> w adds
one gadget to the automaton built so far:

* after u, the arc v goes away (the pair would have been merged);
* w gets the arcs that v has at that moment, and arcs to w appear wherever there are arcs to u.

A word has exactly one path from start to end, which is its encoding. Explicit tables would hold a
row of the vocabulary's length per token, so a transition is worked out from the gadgets when it is first needed
and then kept in the transition table of the task. Decoding emits the label of each arc.
"""

from __future__ import annotations

import gc
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = " "
#: Entries that a task keeps in its word and transition tables before it starts them anew.
KEPT_WORDS = 300_000
KEPT_ARCS = 2_000_000
ROWS_AT_ONCE = 500
#: Latin text without superscript digits and fractions, where the faster expression below splits alike.
_SIMPLE = re.compile(r"[\x00-\x1b\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-ʯ‐-‧]*")
_SIMPLE_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class TokenAutomaton:
    """The automaton of one vocabulary, with its word splitter."""

    def __init__(self, definition: dict):
        model = definition["model"]
        suffix = model["end_of_word_suffix"]
        if not suffix or model.get("unk_token") or definition["pre_tokenizer"]["pretokenizers"][0]["type"] != "Split":
            raise ValueError("only byte-level vocabularies with an end-of-word suffix and a split pattern are supported")
        self.labels = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in definition["added_tokens"]}
        inner = lambda t: t[:-len(suffix)] + END if t.endswith(suffix) else t
        self.ids = {inner(t): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # gadgets: rank at which a token appears, its two parts, and the rank at which a pair is merged
        self.born, self.parts, self.merged = {}, {}, {}
        for rank, pair in enumerate(model["merges"]):
            u, v = pair.split(" ") if isinstance(pair, str) else pair
            a, b, w = (self.ids[inner(x)] for x in (u, v, u + v))
            self.born.setdefault(w, rank)
            self.parts.setdefault(w, (a, b))
            self.merged.setdefault((a, b), rank)
        # labels that merges build from letters: both parts are built and stay side by side until their merge
        self.built, built = {}, set()
        for text, token in sorted(self.ids.items(), key=lambda x: self.born.get(x[1], -1)):
            if token not in self.parts or all(x in built for x in self.parts[token]) and self.arc(*self.parts[token], self.born[token]):
                built.add(token)
                self.built[text] = token

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _start(self) -> None:
        self._arcs: dict[tuple[int, int], bool] = {}
        self._words = _Words(self)
        self._split = regex.compile(self.pattern)
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._table = {text[:k]: -1 for text in self.built for k in range(1, len(text))} | self.built  # -1: start of a label
        letters = _byte_letters()
        self._letters = {b: c for b, c in letters.items() if chr(b) != c}

    def arc(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether ``right`` may follow ``left`` after the merges of lower rank than ``before`` (all, if not given).

        Walks back through the gadgets that made the two tokens. Of equal neighbouring pairs the
        leftmost merges first, so a merge of the same rank counts on the right-hand side only.
        """
        a, b, limit = left, right, len(self.merged) if before is None else before
        while True:
            if self.merged.get((a, b), limit) < limit:
                return False
            born_a, born_b = self.born.get(a, -1), self.born.get(b, -1)
            if born_a < 0 and born_b < 0:
                return True
            if born_a > born_b:  # the state of a began as a copy of that of its right part
                limit, a = born_a, self.parts[a][1]
            else:  # arcs to b appeared where there were arcs to its left part
                limit, b = born_b + 1, self.parts[b][0]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The path of one word: longest labels first, back from positions that lead nowhere."""
        plain = word.isascii() and word.isprintable()
        text = (word if plain else word.encode("utf-8", "replace").decode("latin-1").translate(self._letters)) + END
        path, at, size, table, arcs = [], 0, len(text), self._table, self._arcs
        last, dead = -1, None
        while at < size:
            labels, end = [], at + 1
            while (token := table.get(text[at:end])) is not None and end <= size:
                if token >= 0:
                    labels.append((token, end))
                end += 1
            for token, end in reversed(labels):
                if dead and end in dead:
                    continue
                if last >= 0:
                    allowed = arcs.get((last, token))
                    if allowed is None:
                        if len(arcs) > KEPT_ARCS:
                            arcs.clear()
                        allowed = arcs[last, token] = self.arc(last, token)
                    if not allowed:
                        continue
                path.append((last, at))
                last, at = token, end
                break
            else:
                dead = dead or set()
                dead.add(at)
                last, at = path.pop()
        return (*[t for t, _ in path[1:]], last)

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """Token ids of a text, four bytes each, and the labels of their arcs with a space between tokens.

        A null text has none. Special tokens in the text keep their ids.
        """
        if not text:
            return b"", ""
        found: list[tuple[bytes, str]] = []
        words = self._words
        if len(words) > KEPT_WORDS:
            words.clear()
        for part in self._special.split(text) if self._special else [text]:
            if part in self.special:
                found.append((struct.pack("=i", self.special[part]), part))
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            found += map(words.__getitem__, (_SIMPLE_WORDS if _SIMPLE.fullmatch(part) else self._split).findall(part))
        ids, labels = zip(*found) if found else ((), ())
        return b"".join(ids), " ".join(labels)

    def decode(self, ids: list[int] | None) -> str:
        """Labels of the arcs, with a space between tokens; ids outside the vocabulary are left out."""
        return " ".join([self.labels[i] for i in ids or () if i in self.labels])


class _Words(dict):
    """Ids and labels of the words met so far; a new word is encoded when it is asked for."""

    def __init__(self, automaton: TokenAutomaton):
        self._automaton = automaton

    def __missing__(self, word: str) -> tuple[bytes, str]:
        ids = self._automaton.encode_word(word)
        found = struct.pack(f"={len(ids)}i", *ids), self._automaton.decode(ids)
        if len(word) < 100:
            self[word] = found
        return found


def load_automaton(path: str) -> TokenAutomaton:
    """Compile the vocabulary file at ``path`` (read where the job is planned, then sent to tasks)."""
    with open(path, encoding="utf-8") as file:
        automaton = TokenAutomaton(json.load(file))
    automaton._start()
    return automaton


def _in_tasks(frame: DataFrame, automaton: TokenAutomaton, source: str, made: dict[str, T.DataType], drop_source: bool,
              work: Callable[[TokenAutomaton, list], list[pa.Array]]) -> DataFrame:
    """``frame`` with new columns that ``work`` makes from the values of ``source``."""
    shared = frame.sparkSession.sparkContext.broadcast(automaton)
    kept = [c for c in frame.columns if c not in made]
    place = kept.index(source)
    stay = [i for i in range(len(kept)) if i != place or not drop_source]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                gc.disable()  # the tables hold no cycles, and walking through them takes most of the time
                new = work(shared.value, rows.column(place).to_pylist())
                gc.enable()
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in stay), *new], [*(kept[i] for i in stay), *made])

    schema = T.StructType([*(frame.schema[kept[i]] for i in stay), *(T.StructField(name, kind) for name, kind in made.items())])
    return frame.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(apply, schema)


def encode_texts(docs: DataFrame, automaton: TokenAutomaton, text: str = "text", ids: str = "token_ids",
                 decoded: str | None = None, drop_text: bool = False) -> DataFrame:
    """All rows of ``docs`` with a column of token ids; null and empty texts have an empty list.

    With ``decoded``, a column of that name has the text that the ids decode to, from the labels along
    the same path. Columns that already have the name of a new one are replaced; others are kept as they are.
    """
    def encode(own: TokenAutomaton, texts: list[str | None]) -> list[pa.Array]:
        found = [own.encode(t) for t in texts]
        ends = np.cumsum([0, *(len(i) // 4 for i, _ in found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join([i for i, _ in found]), np.int32)))
        return [lists, pa.array([d for _, d in found], pa.string())] if decoded else [lists]

    made = {ids: T.ArrayType(T.IntegerType())} | ({decoded: T.StringType()} if decoded else {})
    return _in_tasks(docs, automaton, text, made, drop_text, encode)


def decode_tokens(encoded: DataFrame, automaton: TokenAutomaton, ids: str = "token_ids", text: str = "decoded",
                  drop_ids: bool = False) -> DataFrame:
    """All rows with a column of decoded text; no ids give an empty text."""
    return _in_tasks(encoded, automaton, ids, {text: T.StringType()}, drop_ids,
                     lambda own, lists: [pa.array([own.decode(i) for i in lists], pa.string())])
