"""Token counts, decontamination, quality rules, mixing and page texts against plain versions."""

from __future__ import annotations

import os
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from rows import SCHEMA, documents

from quarry.llm import decontamination, html_text, mixing, quality, tokens

ROWS = documents()


def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up strings that are hard to cut.
    hard = ["a<|endoftext|>b <|endoftext|>", "\u0558a\u088f b", "  \n\n  x   ", "it's 'they'll 12\u00b2", "\U0001f600 x\u0301\x1c"]
    rows = ROWS + [(i, t, *ROWS[0][2:]) for i, t in enumerate(hard)]
    found = tokens.count_tokens(spark.createDataFrame(rows, SCHEMA).coalesce(1), path, keep=["doc_id"]).collect()
    whole = Tokenizer.from_file(path).encode_batch([r[1] or "" for r in rows], add_special_tokens=False)
    assert [(r.doc_id, r.n_tokens) for r in found] == [(r[0], len(e)) for r, e in zip(rows, whole, strict=True)]


@pytest.mark.parametrize("block", [200_000, 30])
def test_overlaps_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination.benchmark_blocks, "__defaults__", (block,))
    long = ROWS[4][1].split() + ROWS[25][1].split()
    items = [(1, " ".join(long)), (2, "ka"), (3, None), (4, "..."), (11, " ".join(split(ROWS[67][1])[30:45]).upper()),
             (11, " ".join(split(ROWS[67][1])[30:45]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.overlaps(docs(spark).coalesce(1), benchmark, keep=["doc_id"]).collect()
    windows = defaultdict(set)
    for item, text in items:
        w = decontamination.words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item)
    for row, got in zip(ROWS, found, strict=True):
        w, hit, ids = decontamination.words(row[1]), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    ids |= windows[tuple(w[i:i + n])]
        assert (got.n_words, {i for s in got.spans for i in range(s.first, s.last + 1)}, got.items) == (
            len(w), hit, sorted(ids))


def test_benchmark_passages_are_cut_out(spark):
    benchmark = spark.createDataFrame([(1, " ".join(split(ROWS[67][1])[30:45]))], "item_id bigint, text string")
    clean = decontamination.decontaminate(docs(spark), benchmark)
    assert clean.schema == docs(spark).schema
    assert not decontamination.overlaps(clean, benchmark).where("size(spans) > 0").count()
    assert decontamination.decontaminate(docs(spark), benchmark.limit(0)).count() == len(ROWS)


def measures(text):
    words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(hit))


def test_quality_measures_and_verdicts(spark):
    # Made-up texts with repeated lines, words and symbols.
    extra = ["a b\na b\n\n \n a b", "x y z v w x y z v w", "# a # b | c <d> " * 3, "A B C\x0b\x0c\rD", "w " * 6]
    rows = ROWS + [(i, t, *ROWS[0][2:]) for i, t in enumerate(extra)]
    table = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    assert [tuple(r) for r in table.select(quality.measures(F.col("text")).alias("m")).select("m.*").collect()] == [
        measures(r[1]) for r in rows]
    rules = quality.default_rules(F.col("text"))
    names = quality.ordered(table, rules)
    assert sorted(names) == sorted(rules)
    verdicts = [table.where(quality.verdict(rules, order).isNull()).count() for order in (names, names[::-1])]
    assert verdicts[0] == verdicts[1] == table.where(quality.failed_rule(table).isNull()).count() > 0
    both = table.withColumn("m", quality.measures(F.col("text")))
    assert both.where(quality.verdict(quality.default_rules(F.col("text"), F.col("m")), names).isNull()).count() == verdicts[0]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 17), None, [None, "a", "b", "ü"][i % 4 if i > 600 else 1], None, 0, "") for i in range(2000)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix(table).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    weights = {"a": 1, "b": 2, "ü": 3, None: 1}
    want, capped = {}, set()
    while True:  # share again what sources over the cap give up
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        want = {s: 3 * sizes[s] if s in capped else rest * w / free for s, w in weights.items()}
        over = {s for s in weights if want[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 17 for s in want)
    assert {(r.doc_id, r.copies) for r in mixing.mix(table.repartition(7)).collect()} == {(r.doc_id, r.copies) for r in found}
    only = mixing.mixed_documents(table, spark.createDataFrame([("b", 1)], "source string, weight int"))
    assert {r.source for r in only.select("source").distinct().collect()} == {"b"}
    assert mixing.mix(table.limit(0)).count() == 0


# Made-up pages: (html, main text).
PAGES = [
    (None, ""), ("", ""), ("<p>", ""), ("plain &amp; simple", "plain & simple"),
    ("<html><body><nav><a href=x>Home</a></nav><article><h1>T &lt;1&gt;</h1><p>One  <b>two</b>\nthree.<p>Four&nbsp;five."
     "</article><aside>More</aside><div id='comments'><p>First! A long reader comment that has many more words than "
     "the article itself.</p></div><footer>&copy; x</footer>", "T <1>\nOne two three.\nFour five."),
    ("<body><header>Site</header><div class='cookie-notice'>We use cookies</div><main><p>Only this text counts here.</p>"
     "<form><input name=q><button>Go</button></form><script>var a = '<p>no</p>';</script></main>"
     "<div class=sidebar><ul><li><a href=1>a</a><li><a href=2>b</a></ul></div>", "Only this text counts here."),
    ("<article><!-- <p>x</p> --><p>A</p><ul><li>b<li>c</ul></article>", "A\nb\nc"),
    # Boilerplate without end tags.
    ("<article><p class='promo'>Buy<p>First part of it.<p>Second part of it.</article>", "First part of it.\nSecond part of it."),
    ("<article><h1>Title</h1><div class='ad'>Buy<p>First part of it.<p>Second part of it.</article>",
     "Title\nBuy\nFirst part of it.\nSecond part of it."),
    ("<body><div><nav><a href=x>Home</a></div><p>The text after an open menu.</p>", "The text after an open menu."),
    ("<head><title>T</title><p>No end of the head.</p>", "No end of the head."),
    # Containers of the article with boilerplate words in their names.
    ("<div class='content-sidebar-wrap'><article><p>Held by a wrapper.</p></article><div class='sidebar'>Side</div></div>",
     "Held by a wrapper."),
    ("<div class='post has-comments'><p>A post that has comments.</p></div>", "A post that has comments."),
    ("<form id='page-form'><div><p>A page within a form.</p><button><div>Go</div></button></div></form>", "A page within a form."),
]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(PAGES)], "page_id bigint, html string").coalesce(1)
    assert [r.text for r in html_text.extract_text(pages, keep=["page_id"]).collect()] == [t for _, t in PAGES]


# A made-up page: a short article and six longer comments.
STORY = "<h1>Rain again</h1><p>It rained on the harbour all day.</p><p>The boats stayed in.</p>"
REMARKS = [f"<p>Reader {i} writes at length about the weather, the boats and the price of fish.</p>" * 3 for i in range(6)]
LAYOUTS = {
    "divs": f"<div id='content'>{STORY}</div><div id='comments'>{''.join(f'<div>{r}</div>' for r in REMARKS)}</div>",
    "beside": f"<article>{STORY}</article><section class='reader-comments'>{''.join(REMARKS)}</section>",
    "inside": f"<article>{STORY}<ol class='comment-list'>{''.join(f'<li>{r}</li>' for r in REMARKS)}</ol></article>",
    "articles": f"<main>{STORY}</main><div class=comments>{''.join(f'<article>{r}</article>' for r in REMARKS)}</div>",
    "marked": f"<main>{STORY}{''.join(f'<article class=comment>{r}</article>' for r in REMARKS)}</main>",
    "open": f"<div class='post comments-open'>{STORY}</div><footer>2020</footer>",
    "closed": f"<body class='has-comments'><article class='comments-closed'>{STORY}</article><div id=comments></div></body>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_article_is_kept_and_not_its_comments(layout):
    text = html_text.main_text(f"<html><body>{LAYOUTS[layout]}</body></html>")
    assert text == "Rain again\nIt rained on the harbour all day.\nThe boats stayed in."


def test_the_only_text_or_article_stays_whatever_its_name():
    assert "boats stayed in" in html_text.main_text(f"<div class='comment'><article>{STORY}</article></div><p>Imprint</p>")
    assert "Reader 5" in html_text.main_text(f"<div id='comments'>{''.join(REMARKS)}</div>")


# Made-up broken pages: a piece that is repeated many times.
@pytest.mark.parametrize("piece", ["<a href ", "<div><b></i>", "<b><nav><i></b>", "<tr><td>a<td>b", "<a '\"", "<script", "<!-- "])
def test_broken_pages_take_time_in_step_with_their_length(piece):
    def seconds(times: int) -> float:
        began = time.process_time()
        html_text.main_text(piece * times)
        return time.process_time() - began

    assert seconds(60_000) < 40 * max(seconds(6_000), 0.02)


def test_unfinished_tags_are_text_and_rows_end_rows():
    assert html_text.main_text("<p>One <b>two</b> 3 <x and more") == "One two 3 <x and more"
    assert html_text.main_text("<p title='a>b'>One</p><p title=\"open>Two</p>") == "One\nTwo"
    tree = html_text.parse("<table><tr><td>a<td>b<tr><td>c</table>")
    assert [len(row.parts) for row in tree.parts[0].parts] == [2, 1]


def test_rule_costs_leave_out_the_job_itself(spark):
    table = docs(spark).coalesce(1)
    rules = {"free": F.lit(7) == F.col("key"), "slow": quality.let(
        quality.split_words(F.col("text")), quality.repeated_words) < 0}
    found = quality.costs(table, rules)
    assert found["free"][0] == len(ROWS) - 1 and found["slow"][0] == 0
    assert found["free"][1] < found["slow"][1]


def test_few_distinct_words_at_every_length(spark):
    # Made-up texts: (words, different words).
    sizes = [(12, 6), (12, 7), (99, 49), (99, 50), (101, 50), (101, 51), (10_000, 500), (10_000, 501)]
    texts = [(" ".join(f"w{i % d}" for i in range(n)),) for n, d in sizes]
    rule = quality.default_rules(F.col("text"))["few_distinct_words"]
    found = [r[0] for r in spark.createDataFrame(texts, "text string").coalesce(1).select(rule).collect()]
    assert found == [True, False] * 4
