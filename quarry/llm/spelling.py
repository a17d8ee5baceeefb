"""Spellings of one word, grouped under its most frequent form."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import ascii_lower
from quarry.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
# Words that are compared in one tile at a time, and words of one key that one task compares.
TILE, BLOCK = 128, 2000


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n) of every run of Latin letters with ``shortest`` characters and ``least`` occurrences or more.

    Only A-Z are lower-cased.  NULL and empty texts have no words; repeated
    rows count each.
    """
    found = F.explode(F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0)))
    words = docs.select(found.alias("word")).select(ascii_lower(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def block_keys(word: Column) -> Column:
    """(longer, part, key) structs: two words that are one edit apart share the one for the place of the edit.

    With ``longer`` the length of the longer word, the edit lies in the first,
    second or last third of it, and both words agree outside that third.
    """
    keys = []
    for extra in (0, 1):
        longer = F.length(word) + extra
        first, second = F.floor(longer / 3).cast("int"), F.floor(2 * longer / 3).cast("int")
        head, tail = (lambda n: F.substr(word, F.lit(1), n)), (lambda n: F.right(word, n))
        for part, key in enumerate((tail(longer - first), F.concat(head(first), F.lit(" "), tail(longer - second)),
                                    head(second))):
            keys.append(F.struct(longer.alias("longer"), F.lit(part).alias("part"), key.alias("key")))
    return F.array(*keys)


def code_points(words: list[str], right: bool, pad: int) -> np.ndarray:
    """One row of code points per word, padded on the right, or reversed so that word ends line up."""
    width = max(map(len, words))
    rows = [w[::-1].ljust(width, chr(pad)) if right else w.ljust(width, chr(pad)) for w in words]
    points = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32).reshape(len(words), width)
    return np.ascontiguousarray(points.astype(np.uint8 if points.max() < 256 else np.uint32).T)


def shared(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Number of equal leading code points of every word of ``one`` with every word of ``two``."""
    alive = np.ones((one.shape[1], two.shape[1]), bool)
    length = np.zeros(alive.shape, np.uint16)
    for a, b in zip(one, two):
        alive &= a[:, None] == b
        if not alive.any():
            break
        length += alive
    return length


def single_edits(words: list[str], group: np.ndarray, block: np.ndarray, apart: np.ndarray, longer: np.ndarray,
                 part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words of one group (equal numbers, sorted) that are exactly one edit apart.

    Tiles of words are compared with each other as padded matrices: two words
    differ by one insertion, deletion or replacement when their common prefix
    and suffix together reach the longer length minus one.  A pair counts only
    in the group for the third that holds the first difference, and in groups
    marked ``apart`` only between different blocks.
    """
    size = np.array([len(w) for w in words])
    # Different padding on the two sides never counts as equal.
    (left, other_left), (right, other_right) = ([code_points(words, r, pad) for pad in (0, 1)] for r in (False, True))
    ends = np.searchsorted(group, group, side="right")
    found = [np.zeros((2, 0), np.int64)]
    for i in range(0, len(words), TILE):
        a = slice(i, i + TILE)
        for j in range(i, int(ends[min(i + TILE, len(words)) - 1]), TILE):
            b = slice(j, j + TILE)
            prefix = shared(left[:, a], other_left[:, b])
            near = prefix + shared(right[:, a], other_right[:, b]) + 1 >= longer[a][:, None]
            near &= (group[a][:, None] == group[b]) & (np.maximum(size[a][:, None], size[b]) == longer[a][:, None])
            x, y = np.nonzero(near)
            first, x, y = prefix[x, y].astype(np.int64), x + i, y + j
            third = (first >= longer[x] // 3).astype(int) + (first >= 2 * longer[x] // 3)
            good = (x < y) & (third == part[x]) & (~apart[x] | (block[x] != block[y]))
            found.append(np.stack([x[good], y[good]]))
    return tuple(np.concatenate(found, axis=1))


def near_words(counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, near, near_n): both directions of every pair of words in ``counts`` that are one edit apart."""
    keyed = counts.select("word", "n", F.explode(block_keys(F.col("word"))).alias("at")).select(
        "word", "n", "at.longer", "at.part", F.xxhash64("at").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > block)
    # The words of a large key are dealt into blocks, and every two blocks meet in a group of their own.
    blocks = F.coalesce(F.ceil(F.col("size") / block), F.lit(1)).cast("int")
    dealt = (keyed.join(sizes, "key", "left").withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                     (F.col("block") != F.col("other")).alias("apart"), "block", "longer", "part", "word", "n"))

    def pairs(table: pa.Table) -> pa.RecordBatch:
        words = table.column("word").to_pylist()
        columns = [table.column(c).to_numpy() for c in ("group", "block", "apart", "longer", "part")]
        x, y = map(pa.array, single_edits(words, *columns))
        one, two = (table.select(["word", "n"]).take(i).combine_chunks() for i in (x, y))
        both = [pa.concat_arrays([*a.chunks, *b.chunks]) for a, b in (
            (one["word"], two["word"]), (two["word"], one["word"]), (two["n"], one["n"]))]
        return pa.RecordBatch.from_arrays(both, ["word", "near", "near_n"])

    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            group = table.column("group").to_numpy()
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield pairs(table.slice(0, whole))
            rest = table.slice(whole)
        if rest is not None and rest.num_rows:
            yield pairs(rest)

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(
        compare, "word string, near string, near_n bigint")


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root): where ``form`` leads when followed to its end, by doubling the steps.

    A form is at least ten times as frequent as its word, so chains are short.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "spelling-steps")
    longest = forms.agg(F.max("form_n")).first()[0] or 1
    for _ in range(max(0, math.ceil(math.log2(max(1.0, math.log10(longest)))))):
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                       "spelling-steps")
    return steps


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, times: int = 10,
                      block: int = BLOCK) -> DataFrame:
    """Every word of ``docs`` with the more frequent spelling it probably stands for.

    One row per word of ``word_counts``: word, form, root, n, n_near, form_n.
    Near words differ by one inserted, deleted or replaced character; n_near
    counts them.  ``form`` is the near word with most occurrences (on ties the
    first in code-point order) if it has ``times`` times those of the word or
    more, else NULL; ``root`` is the last of the forms that follow, or the word
    itself.  A table without such words gives no rows.
    """
    counts = stored(word_counts(docs, text, shortest, least), "word-counts")
    best = near_words(counts, block).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    joined = stored(counts.join(best, "word", "left").withColumn("good", F.coalesce(form_n >= times * F.col("n"), F.lit(False)))
                    .select("word", F.when(F.col("good"), F.col("best.near")).alias("form"), "n",
                            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                            F.when(F.col("good"), form_n).alias("form_n")), "near-words")
    roots = with_roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
