"""URL filter, chat formatting and page languages."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F
from rows import SCHEMA, documents

import corpus_pipeline
from quarry.llm import chat, language, urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
# Made-up addresses: (url, host, path, rule).
URLS = [
    ("https://a.example.com/en/1?x=/fr#y", "a.example.com", "/en/1", "example.com/en/"),
    ("http://WWW.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
    ("http://x.www.example.com/en/2", "x.www.example.com", "/en/2", "www.example.com/en/"),
    ("http://badexample.com/en/2", "badexample.com", "/en/2", "com/"), ("http://example.com?a://b/c", "example.com", "", None),
    ("http://b.net/es/", "b.net", "/es/", "net/es/"), ("no address", "", "", None), (None, "", "", None), ("://", "", "", None),
]


def test_rules_and_parts_of_urls(spark):
    table = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id bigint, url string, host string")
    found = sorted(urls.judge_urls(table, RULES).collect(), key=lambda r: r.page_id)
    assert [(r.url, r.host, r.path, r.rule) for r in found] == URLS
    assert all(r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block") for r in found)


def test_trees_recognise_held_out_urls(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(600):  # made-up spam has digits, hyphens and parameters
        bad = rng.random() < 0.4
        name = "".join(rng.choice("abcdefgh") for _ in range(rng.randint(4, 9)))
        rows.append((f"http://{name}-{rng.randint(10, 99)}.{rng.choice(['top', 'org'])}/x?id={rng.random()}&r={name}" if bad
                     else f"https://{name}.{rng.choice(['org', 'org', 'top'])}/{name}/about", bad))
    table = spark.createDataFrame(rows, "url string, blocked boolean")
    scored = urls.fit_url_filter(table.limit(400)).score(table.subtract(table.limit(400)))
    assert scored.agg(F.avg(((F.col("block_probability") > 0.5) == F.col("blocked")).cast("int"))).first()[0] > 0.95
    one_kind = urls.fit_url_filter(table.where("blocked")).score(table)
    assert one_kind.agg(F.min("block_probability")).first()[0] == 1.0


def test_formatted_chats_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    odd = ["### user:\n\\0 </turn>\n", "\\### \\\\1</turn>", "", None, "####", "\\", "a\\n"]
    rows = [(c, t, r, odd[(c + t) % len(odd)]) for c in range(9) for t, r in enumerate(["user", "assistant"] * 2)]
    rows += [(20, 0, "assistant", "x"), (21, 0, None, "y"), (22, 0, "a:\nb\\n", "z"), (23, 1, "assistant", "2"), (23, 0, "user", "1")]
    found = {r.conv_id: r for r in chat.digests(spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        loss = "".join(x for _, r, x in turns if r == "assistant")
        got = found[conv]
        assert (got.n_turns, got.turns_sha256, got.loss_chars, got.loss_sha256, got.valid) == (
            len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(),
            conv < 20 or conv == 23)


def test_languages_of_pages(spark):
    rng = random.Random(3)
    sounds = {"en": ["th", "ing", "wh", "er"], "fr": ["eau", "oi", "é", "ment"], "de": ["sch", "ung", "ü", "ein"]}

    def text(lang, n):
        return " ".join("".join(rng.choice(sounds[lang]) for _ in range(2)) for _ in range(n))

    labelled = spark.createDataFrame([(text(k, 40), k) for k in sounds for _ in range(20)] + [(None, "en"), ("x", None)],
                                     "text string, lang string")
    model = language.fit_language_model(labelled)
    truth = {i: rng.choice(list(sounds)) for i in range(200)}
    pages = [(i, f"http://{k}.example.org/", f"<html lang='{rng.choice(['en', k])}'><p>{text(k, 4)}</p>")
             for i, k in truth.items()]
    pages += [(900, None, None), (901, "http://x.de/", ""), (902, "", "<html lang=fr>")]
    found = {r.page_id: r for r in language.identify(
        spark.createDataFrame(pages, "page_id bigint, url string, html string"), model).collect()}
    assert len(found) == len(pages)
    assert sum(found[i].lang == k for i, k in truth.items()) >= 195
    assert (found[901].lang, found[902].lang) == ("de", "fr")


def test_rare_languages_stored_last_are_learnt(spark):
    # Made-up texts, stored by language.
    rows = [("the thing there", "en")] * 6_000 + [("eau oiseau moi", "fr")] * 2
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_language_model(labelled.coalesce(1))
    assert model.languages == ["en", "fr"]
    again = language.fit_language_model(labelled.repartition(7))
    assert again.languages == model.languages and (again.logs == model.logs).all()
    pages = spark.createDataFrame([(1, "http://a.org/", "<html lang=fr><p>oiseau")], "page_id int, url string, html string")
    assert language.identify(pages, model).first().lang == "fr"


def test_pipeline_keeps_columns_and_drops_copies(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        if name != "benchmark decontamination":
            after = stage(spark, docs, "")
            assert after.columns[:len(docs.columns)] == docs.columns
            assert 0 < after.count() <= docs.count()
            docs = after.select(*docs.columns)
            assert stage(spark, docs.limit(0), "").count() == 0


def test_pages_without_any_known_language(spark):
    model = language.fit_language_model(spark.createDataFrame([], "text string, lang string"))
    pages = spark.createDataFrame([(1, "http://a.fr/x", "<html lang=fr><p>oiseau")], "page_id int, url string, html string")
    found = language.identify(pages, model).collect()
    assert [tuple(r) for r in found] == [(1, "a.fr", "fr", None, None, None)]


def test_long_texts_outweigh_a_wrong_declaration(spark):
    # Made-up texts.
    model = language.fit_language_model(spark.createDataFrame(
        [("the thing where other things were", "en"), ("eau oiseau moi toi bateau", "fr")] * 3, "text string, lang string"))
    pages = spark.createDataFrame([(1, "http://a.org/", f"<html lang=en><p>{'eau oiseau moi ' * 50}")],
                                  "page_id int, url string, html string")
    assert language.identify(pages, model).first().lang == "fr"


def test_deduplicating_stages_take_map_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumn("about", F.create_map(F.lit("a"), "source"))
    for name, stage in corpus_pipeline.STAGES[1:3]:
        plain = stage(spark, docs.drop("about"), "")
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        assert after.count() == plain.count()
