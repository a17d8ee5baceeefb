"""Benchmark texts inside documents, found with a suffix automaton over words."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# A word is a run of digits, letters a-z (A-Z lower-cased) and characters beyond ASCII.
WORD = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD_BYTES = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in _LOWER)
# Benchmark words held by one automaton; larger benchmarks are matched in blocks.
BLOCK_WORDS = 200_000


def words(text: str | None) -> list[bytes]:
    """The normalised words of a text as UTF-8 bytes."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class SuffixAutomaton:
    """All word sequences of the items, matched against a stream of words.

    A window is ``window`` consecutive words of an item, or a whole shorter
    item.  ``alarm`` gives, for each state, the match length at which a window
    ends there, so streaming costs one comparison per word.
    """

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.window = window
        self.next, self.link, self.length = [{}], [-1], [0]
        self.windows, shorts = defaultdict(set), defaultdict(list)
        for item, sequence in items:
            if not sequence:
                continue
            last = 0
            for word in sequence:
                last = self._extend(last, word)
            for i in range(len(sequence) - window + 1):
                self.windows[tuple(sequence[i:i + window])].add(item)
            if len(sequence) < window:
                shorts[tuple(sequence)].append(item)
        # States are cloned while building, so short items are placed when all words are in.
        ends = defaultdict(list)
        for sequence, found in shorts.items():
            state = 0
            for word in sequence:
                state = self.next[state][word]
            ends[state].append((len(sequence), found))
        self.shorts: list[list] = [[]] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.shorts[state] = self.shorts[self.link[state]] + ends.get(state, [])
        self.alarm = [min([window, *(n for n, _ in s)]) for s in self.shorts]

    def _add(self, length: int, edges: dict, link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The part of ``target`` that is one word longer than ``state``, as a state of its own."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def hits(self, stream: list[bytes]) -> list[tuple[int, int, set[int]]]:
        """(first word, last word, items) of every window in the stream, by last word."""
        follow, link, longest, alarm = self.next, self.link, self.length, self.alarm
        root, state, matched, found = follow[0], 0, 0, []
        for i, word in enumerate(stream):
            target = follow[state].get(word)
            if target is None:
                if word not in root:
                    state = matched = 0
                    continue
                while target is None:
                    state = link[state]
                    target = follow[state].get(word)
                matched = longest[state]
            state = target
            matched += 1
            if matched >= alarm[state]:
                if matched >= self.window:
                    first = i - self.window + 1
                    found.append((first, i, self.windows[tuple(stream[first:i + 1])]))
                found += [(i - n + 1, i, set(items)) for n, items in self.shorts[state] if n <= matched]
        return found


def merged(hits: list[tuple[int, int, set[int]]]) -> list[list[int]]:
    """Overlapping or touching word spans as one [first, last] span each, in order."""
    spans: list[list[int]] = []
    for first, last, _ in sorted(hits, key=lambda h: h[:2]):
        if spans and first <= spans[-1][1] + 1:
            spans[-1][1] = max(spans[-1][1], last)
        else:
            spans.append([first, last])
    return spans


class Matcher:
    """Matches texts against the benchmark, one automaton per block."""

    def __init__(self, blocks, window: int):
        self.blocks = blocks
        # One block at a time stays in memory.
        self.automaton = lru_cache(maxsize=1)(lambda i: SuffixAutomaton(blocks[i].value, window))

    def hits(self, streams: list[list[bytes]]) -> list[list[tuple[int, int, set[int]]]]:
        found: list[list] = [[] for _ in streams]
        for i in range(len(self.blocks)):
            automaton = self.automaton(i)
            for hits, stream in zip(found, streams, strict=True):
                hits += automaton.hits(stream)
        return found


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_words: int = BLOCK_WORDS):
    """Broadcast lists of (item, words), each of at most ``block_words`` words or one item."""
    sc = benchmark.sparkSession.sparkContext
    blocks, block, size = [], [], 0
    for row in benchmark.select(F.col(item).alias("i"), F.col(text).alias("t")).toLocalIterator():
        sequence = words(row.t)
        if block and size + len(sequence) > block_words:
            blocks.append(sc.broadcast(block))
            block, size = [], 0
        block.append((row.i, sequence))
        size += len(sequence)
    return [*blocks, sc.broadcast(block)] if block else blocks


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
             item: str = "item_id", item_text: str = "text",
             keep: list[str | Column] | None = None) -> DataFrame:
    """``keep`` columns of every document plus n_words, spans and items.

    ``spans`` are the word ranges (first, last; from 0) covered by windows of
    the benchmark, ``items`` the ids of the items with such a window.  Windows
    are ``window`` consecutive words of an item, or all words of a shorter one.
    Items without words match nothing; NULL texts have no words; repeated rows
    and items are matched each on their own.
    """
    blocks = benchmark_blocks(benchmark, item, item_text)
    kept = docs.select(*(keep or []), F.col(text).alias("__text"))
    item_type = benchmark.schema[item].dataType
    spans_type = T.ArrayType(T.StructType().add("first", "long").add("last", "long"))
    schema = (kept.drop("__text").schema.add("n_words", "long").add("spans", spans_type)
              .add("items", T.ArrayType(item_type)))
    spans_arrow, items_arrow = to_arrow_type(spans_type), to_arrow_type(T.ArrayType(item_type))

    def run(batches):
        matcher = Matcher(blocks, window)
        for batch in batches:
            streams = [words(t) for t in batch.column("__text").to_pylist()]
            hits = matcher.hits(streams)
            spans = [[{"first": a, "last": b} for a, b in merged(h)] for h in hits]
            items = [sorted(set().union(*(h[2] for h in hit)), key=lambda x: (x is None, x)) for hit in hits]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([len(s) for s in streams], pa.int64()), pa.array(spans, spans_arrow),
                 pa.array(items, items_arrow)], schema.names)

    return kept.mapInArrow(run, schema)


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5,
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without benchmark passages: same columns, shorter texts, fewer rows.

    Every span of words covered by benchmark windows is cut out of its text,
    with what stands between its words.  A document with more than
    ``max_coverage`` of its words in such spans goes as a whole.  Texts
    without a match, NULL texts among them, stay as they are.
    """
    blocks = benchmark_blocks(benchmark, item, item_text)
    schema, place = docs.schema, docs.columns.index(text)

    def cut(body: str, spans: list[list[int]]) -> str:
        data = body.encode()
        found = [m.span() for m in re.finditer(WORD, data.translate(_LOWER))]
        out, at = [], 0
        for first, last in spans:
            out.append(data[at:found[first][0]])
            at = found[last][1]
        return b"".join([*out, data[at:]]).decode()

    def run(batches):
        matcher = Matcher(blocks, window)
        for batch in batches:
            bodies = batch.column(place).to_pylist()
            streams = [words(t) for t in bodies]
            stays = []
            for i, hits in enumerate(matcher.hits(streams)):
                spans = merged(hits)
                covered = sum(b - a + 1 for a, b in spans)
                stays.append(covered <= max_coverage * len(streams[i]))
                if spans and stays[-1]:
                    bodies[i] = cut(bodies[i], spans)
            columns = list(batch.columns)
            columns[place] = pa.array(bodies, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(pa.array(stays, pa.bool_()))

    return docs.mapInArrow(run, schema)
