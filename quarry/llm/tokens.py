"""Token counts of documents under a byte-level BPE vocabulary."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this family cut text before merging.
SPLIT = r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
ASCII_SPLIT = r" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
# The characters that stand for bytes in such vocabularies: printable ones for
# themselves, the other 68 bytes in order from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}
# Distinct pre-tokens remembered by a task before it starts over.
REMEMBERED = 500_000


class PieceCounts(dict):
    """Number of vocabulary pieces of each pre-token, counted when first asked for."""

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize

    def __missing__(self, pretoken: str) -> int:
        n = self[pretoken] = len(self.tokenize(pretoken.encode().decode("latin-1").translate(BYTE_CHARACTERS)))
        return n


class TokenCounter:
    """Counts a text's tokens from its pre-token frequencies; no ids of the text are built.

    A text is first cut at the vocabulary's special strings (each is one
    token), as the tokenizer does by default.  Characters that Unicode
    assigned only lately may be letters to one library and not to the other,
    so texts with them are cut by the tokenizer itself.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.find, self.find_ascii = regex.compile(SPLIT).findall, re.compile(ASCII_SPLIT, re.ASCII).findall
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self.pieces, self.known = PieceCounts(self.tokenizer.model), set()

    def pretokens(self, text: str) -> list[str]:
        if text.isascii():
            return self.find_ascii(text)
        if new := set(text) - self.known:
            new = {c for c in new if unicodedata.category(c) != "Cn"}
            self.known |= new
            if not self.known.issuperset(text):
                return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.find(text)

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        frequencies = Counter()
        for part in parts:
            frequencies.update(self.pretokens(part))
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        pieces = self.pieces
        return len(parts) - 1 + sum(pieces[p] * n for p, n in frequencies.items())


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text",
                 keep: list[str | Column] | None = None, out: str = "n_tokens") -> DataFrame:
    """``keep`` columns of every row plus the number of tokens of its whole text.

    ``vocabulary`` is the path of a tokenizer file that every executor can
    open.  Each task counts the pieces of a distinct pre-token once and joins
    them to the pre-token frequencies of its documents, so nothing is shuffled
    and no token ids are built.  NULL and empty texts have 0 tokens; repeated
    rows are counted each on their own; other columns of ``docs`` are ignored.
    """
    kept = docs.select(*(keep or []), F.col(text).alias("__text"))
    schema = kept.drop("__text").schema.add(out, "long")

    def run(batches):
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column("__text")]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], schema.names)

    return kept.mapInArrow(run, schema)
