"""Byte-pair encoding of texts into packed token ids, and decoding back into pieces.

Vocabularies are tokenizer files whose words end in a suffix (such as
``</w>``): text is put in NFC and lower case, cut into words, and every word is
merged on its own, so each distinct word is merged once per Python worker.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import pieces
from quarry.llm.tokens import BYTE_CHARACTERS

# How vocabularies of this family cut normalized text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
ASCII_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+"
# Words of more characters find their next merge with a heap instead of a scan.
SHORT_WORD = 200
# Distinct words after which a worker forgets those it has not met since the last time.
REMEMBERED = 150_000
NEVER = 1 << 30


class Encoder(dict):
    """Packed ids (little-endian, 32 bits each) of every word asked for so far."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.ids, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in stored["added_tokens"]}
        self.cut = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.tokenizer = Tokenizer.from_file(path)
        self.find, self.find_ascii = regex.compile(SPLIT).findall, re.compile(ASCII_SPLIT, re.ASCII).findall
        self.plain, self.odd = set(map(chr, range(128))), set()
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if (packed := self.earlier.get(word)) is None:
            text = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            packed = array("I", [self.ids[p] for p in self.merged(text) if p in self.ids]).tobytes()
        self[word] = packed
        return packed

    def merged(self, text: str) -> list[str]:
        """The pieces of one word: the adjacent parts of lowest rank are joined, leftmost first, until none can be.

        ``starts`` holds the boundaries of the parts and ``ranks`` the rank of
        each part's merge with the next one.
        """
        if len(text) > SHORT_WORD:
            return self.merged_long(text)
        letters = [*text[:-1], text[-1:] + self.suffix]
        starts, text = [*range(len(text)), len(text) + len(self.suffix)], text + self.suffix
        rank_of = self.ranks.get
        ranks = [rank_of(pair, NEVER) for pair in zip(letters, letters[1:])]

        def rank(i: int) -> int:
            a, b, c = starts[i:i + 3]
            return rank_of((text[a:b], text[b:c]), NEVER)

        while ranks and (lowest := min(ranks)) < NEVER:
            i = ranks.index(lowest)
            del starts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(i - 1)
            if i < len(ranks):
                ranks[i] = rank(i)
        return [text[a:b] for a, b in zip(starts, starts[1:])]

    def merged_long(self, text: str) -> list[str]:
        """The same pieces for a long word, in time that grows with its length and not with the square of it."""
        parts: list[str | None] = [*text[:-1], text[-1] + self.suffix]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting: list[tuple[int, int, str, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i], parts[after[i]]
                if (rank := self.ranks.get(pair)) is not None:
                    heapq.heappush(waiting, (rank, i, *pair))

        for i in range(len(parts)):
            offer(i)
        while waiting:
            _, i, left, right = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue  # one of the two was merged meanwhile
            parts[i], parts[j], after[i] = left + right, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p is not None]

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return self.find_ascii(text.lower())
        for c in set(text) - self.plain - self.odd:
            # Libraries know different versions of Unicode: ask the tokenizer how it treats a character.
            probe = f"a{c}{c}! {c}\u0334"
            (self.plain if self.cut_here(probe) == self.cut_there(probe) else self.odd).add(c)
        return self.cut_here(text) if self.odd.isdisjoint(text) else self.cut_there(text)

    def cut_here(self, text: str) -> list[str]:
        # A final sigma is lower-cased like any other.
        return self.find(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def cut_there(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [normal[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; a special string in it is one token."""
        if len(self) > REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        out, at = [], 0
        for found in self.cut.finditer(text):
            out += [self[w] for w in self.words(text[at:found.start()])]
            out.append(self.special[found[0]])
            at = found.end()
        out += [self[w] for w in self.words(text[at:])]
        return b"".join(out)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per vocabulary and Python worker, kept for its later tasks."""
    return Encoder(path)


@lru_cache(maxsize=2)
def pieces_by_id(path: str) -> dict[int, str]:
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    return {i: p for p, i in stored["model"]["vocab"].items()} | {t["id"]: t["content"] for t in stored["added_tokens"]}


def encode(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str | Column] | None = None,
           out: str = "tokens") -> DataFrame:
    """``keep`` columns of every row plus the token ids of its whole text, as packed binary.

    ``out`` holds little-endian unsigned 32-bit ids, the form in which training
    shards store them; no begin or end token is added.  ``vocabulary`` is the
    path of a tokenizer file that every executor can open.  NULL and empty
    texts give no tokens (an empty binary); rows are encoded each on their own,
    repeated ones too, and other columns are ignored.
    """
    kept = docs.select(*(keep or []), F.col(text).alias("__text"))
    schema = kept.drop("__text").schema.add(out, "binary")

    def run(batches):
        to_ids = encoder(vocabulary).encode
        for batch in pieces(batches, "__text"):
            packed = [to_ids(t.as_py() or "") for t in batch.column("__text")]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], schema.names)

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, tokens: str = "tokens", keep: list[str | Column] | None = None,
           out: str = "text") -> DataFrame:
    """``keep`` columns of every row plus the text of its packed token ids.

    These vocabularies define no decoder of their own, so their pieces, special
    tokens included, are joined by single spaces.  Unknown ids are left out;
    NULL and empty token lists give an empty text.
    """
    kept = encoded.select(*(keep or []), F.col(tokens).alias("__tokens"))
    schema = kept.drop("__tokens").schema.add(out, "string")

    def run(batches):
        known = pieces_by_id(vocabulary)
        for batch in pieces(batches, "__tokens"):
            texts = [" ".join([known[i] for i in array("I", t.as_py() or b"") if i in known])
                     for t in batch.column("__tokens")]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], schema.names)

    return kept.mapInArrow(run, schema)
