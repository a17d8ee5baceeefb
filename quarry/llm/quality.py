"""Document quality rules, cheapest and most selective first."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def plain_spaces(text: Column) -> Column:
    """``text`` with tabs and line ends as spaces; "" for NULL."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Runs of anything but spaces, tabs and line ends; none for NULL."""
    return F.array_remove(F.split(plain_spaces(text), " "), "")


def count_of(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def symbol_count(text: Column) -> Column:
    return F.coalesce(F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")), F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" " + SPACES)) != "")
    return F.coalesce(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside windows of 5 words that ``words`` has at least twice, first ones included.

    Windows are compared by 64-bit hash.  Only texts with a repeated window
    sort theirs; the others stop at a distinct count.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 5), lambda i: F.xxhash64(
        *(F.get(words, i + k) for k in range(5))))

    def neighbours(x: Column, body: Callable[[Column, Column], Column]) -> Column:
        return F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), body)

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(placed, lambda p: F.flatten(neighbours(p, lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))
        return let(F.sort_array(F.array_distinct(same)), lambda starts: F.aggregate(
            neighbours(starts, lambda a, b: F.least(b - a, F.lit(5))), F.lit(5), lambda x, y: x + y))

    return F.when(F.size(words) <= 5, 0).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text as a struct; 0 for NULL."""
    return let(split_words(text), lambda words: F.struct(*(value.cast("long").alias(name) for name, value in {
        "n_words": F.size(words), "word_chars": F.char_length(F.replace(plain_spaces(text), F.lit(" "), F.lit(""))),
        "n_symbols": symbol_count(text), "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words)}.items())))


def base_rules(measured: Column) -> dict[str, Column]:
    """Rules on the measures alone: too few words, or over a fifth of them in repeated windows."""
    return {"few_words": measured["n_words"] < 10,
            "repeated_words": 100 * measured["n_repeat_words"] > 20 * measured["n_words"]}


def default_rules(text: Column, measured: Column | None = None) -> dict[str, Column]:
    """Conditions under which a document is rejected.

    With the struct of ``measures`` as a column the rules read it; otherwise
    each rule computes only what it needs.
    """
    def get(name: str, value: Column) -> Column:
        return value if measured is None else measured[name]

    words = split_words(text)
    n_words = get("n_words", F.size(words))
    return {
        "few_words": n_words < 10,
        "repeated_words": 100 * measured["n_repeat_words"] > 20 * n_words if measured is not None else let(
            words, lambda w: 100 * repeated_words(w) > 20 * F.size(w)),
        "symbols": 10 * get("n_symbols", symbol_count(text)) > n_words,
        "word_length": ~F.char_length(text).between(2 * n_words, 20 * n_words),
        "duplicate_lines": 2 * get("n_dup_lines", duplicate_lines(text)) > 1 + count_of(text, "\n"),
        "capitals": (F.upper(text) == text) & (F.lower(text) != text),
        "exclamations": 5 * count_of(text, "!") > n_words,
        # A vocabulary grows with the root of the text's length at least, so half the words is too much to ask of long ones.
        "few_distinct_words": let(words, lambda w: let(F.size(F.array_distinct(w)).cast("double"), lambda d: (
            2 * d <= F.size(w)) & (d * d <= 25 * F.size(w)))),
    }


def costs(sample: DataFrame, rules: dict[str, Column], repeats: int = 25) -> dict[str, tuple[int, float]]:
    """Rejected rows and seconds of work of every rule on ``sample``.

    Each rule is tried on every row ``repeats`` times, once its code is
    compiled; the time of a job without any rule is taken off.
    """
    again = sample.withColumn("__again", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def run(rule: Column) -> tuple[int, float]:
        job = again.agg(F.count_if(rule))
        rejected = job.first()[0]
        began = time.perf_counter()
        job.first()
        return rejected // repeats, time.perf_counter() - began

    idle = run(F.col("__again") < 0)[1]
    # Less than a millisecond cannot be told from nothing.
    return {name: (rejected, max(seconds - idle, 0.001)) for name, (rejected, seconds) in (
        (name, run(rule)) for name, rule in rules.items())}


def ordered(docs: DataFrame, rules: dict[str, Column], sample_rows: int = 200, fraction: float = 0.1,
            seed: int = 7) -> list[str]:
    """Rule names by rejections per second of work on a sample, best first.

    The sample (at most ``sample_rows`` rows) only sets the order in which
    rules are tried, never which documents they reject.
    """
    rows = docs.sample(fraction, seed).take(sample_rows)
    found = costs(docs.sparkSession.createDataFrame(rows, docs.schema), rules)
    return sorted(rules, key=lambda r: -(found[r][0] + 1) / found[r][1])


def verdict(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects a row, or NULL; later rules are then not computed."""
    return reduce(lambda rest, name: F.when(rules[name], F.lit(name)).otherwise(rest),
                  reversed(order), F.lit(None).cast("string"))


def failed_rule(docs: DataFrame, text: str = "text", rules: dict[str, Column] | None = None) -> Column:
    """A column for ``docs``: the name of a rule that rejects the row, NULL where it is kept.

    Rules are tried in the order of rejections per cost, estimated on a
    sample, and stop at the first rejection.  A row is kept if no rule
    rejects it, so the order never changes what is kept.  NULL and empty texts
    have no words and are rejected; repeated rows get the same verdict.
    """
    rules = rules or default_rules(F.col(text))
    return verdict(rules, ordered(docs, rules))
