"""Small corpora with known answers: copies, passages, odd rows and exact round trips. All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from auditlake.llm import bpe, conversations, languages, main_text, toxicity, url_filter
from auditlake.llm.contamination import contamination
from auditlake.llm.exact_duplicates import exact_duplicates, golomb_decode, golomb_encode
from auditlake.llm.near_duplicates import near_duplicates
from auditlake.llm.token_files import read_token_files, write_token_files

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "ra", "vo", "x", "lin", "der", "qu")]


def table(spark, texts, extra="note"):
    rows = [(k, t, "unused") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra} string")


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_golomb_code_round_trip():
    for size in (1, 2, 1000):
        values = np.unique(np.random.default_rng(size).integers(0, 1 << 60, size, dtype=np.uint64))
        assert (golomb_decode(len(values), *golomb_encode(values)) == values).all()


def test_exact_duplicates(spark):
    texts = ["a b", "A b", "a b", None, "", "é" * 50_000, "é" * 50_000, "a b"]
    got = {r.doc_id: r for r in exact_duplicates(table(spark, texts, "fingerprint")).collect()}
    assert {k: (r.keep_id, r.group_size) for k, r in got.items()} == {
        0: (7, 3), 1: (1, 1), 2: (7, 3), 3: (4, 2), 4: (4, 2), 5: (6, 2), 6: (6, 2), 7: (7, 3)}
    assert got[3].text_sha256 == hashlib.sha256(b"").hexdigest() and not got[3].kept and got[7].kept
    assert exact_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("owned_rows", [7, 4_000_000])
def test_exact_duplicates_match_brute_force(spark, monkeypatch, owned_rows):
    """Made-up texts with copies in many partitions; one text makes up a third of all rows."""
    monkeypatch.setattr("auditlake.llm.exact_duplicates.OWNED_ROWS", owned_rows)
    texts = ["hot" if k % 3 == 0 else prose(k * k % 397, 5) for k in range(900)]
    ids = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids[text].append(doc_id)
    got = exact_duplicates(table(spark, texts).repartition(6)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == {
        k: (max(ids[t]), len(ids[t]), k == max(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for k, t in enumerate(texts)}


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(1), [None, "", "  ", "one", "One", "one two"]
    for seed in range(6):
        words = prose(seed, 120).split()
        for copy in range(8):
            changed = words.copy()
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = rng.choice(WORDS)
            texts.append(" ".join(changed))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k: k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    low[a] = min(low[a], low[b])
    got = near_duplicates(table(spark, texts, "bucket"), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        k: (len(s), low[k], low[k] == k) for k, s in enumerate(sets)}
    assert near_duplicates(table(spark, [])).count() == 0


def test_contamination(spark):
    item = prose(3, 30)
    words = item.split()
    items = spark.createDataFrame([(1, item), (2, "short Item here"), (3, None), (4, "")], "item_id long, text string")
    texts = ["x " + " ".join(words[5:15]).upper() + " y", " ".join(words[5:14]), "a short item, here!", None, item + " " + item]
    got = {r.doc_id: (r.n_words, r.hit, r["items"]) for r in contamination(table(spark, texts, "items"), items).collect()}
    assert got[0] == (12, list(range(1, 11)), [1])
    assert got[1] == (9, [], []) and got[3] == (0, [], [])
    assert got[2] == (4, [1, 2, 3], [2])
    assert got[4] == (60, list(range(60)), [1])


def test_contamination_by_repeated_words(spark):
    """A word that texts and items repeat thousands of times, and brute force on short texts."""
    items = [(1, "aha " * 30_000), (2, "aha " * 12), (3, prose(8, 14)), (4, "ka lo"), (4, "ka lo")]
    rng = random.Random(2)
    texts = ["aha " * 60_000] + [" ".join(rng.choices(["aha " * 6, prose(8, 14), "ka lo", "mi"], k=6)) for _ in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.hit, r["items"]) for r in contamination(table(spark, texts), benchmark).collect()}
    assert got.pop(0) == (list(range(60_000)), [1, 2])
    for doc_id, (hit, found) in got.items():
        words, want, owners = texts[doc_id].split(), set(), set()
        for item_id, text in items:
            item = text.split()[:200]
            size = min(10, len(item))
            windows = {tuple(item[k: k + size]) for k in range(len(item) - size + 1)}
            for k in range(len(words) - size + 1):
                if tuple(words[k: k + size]) in windows:
                    want.update(range(k, k + size))
                    owners.add(item_id)
        assert (hit, found) == (sorted(want), sorted(owners))


def test_encoding_equals_the_library(spark):
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "é", "日", "'s", "12", "!", "<|endoftext|>", "\u3000", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(60)]
    texts += ["ab" * 3000, " " * 3000 + "x", "\n" * 2000, None, ""]
    file = tokenizer("byte_bpe_50k.json")
    own = Tokenizer.from_file(file)
    for row in bpe.decode(bpe.encode(table(spark, texts, "ids"), file, piece=64), file).collect():
        ids = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == own.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, scratch):
    texts, file = [prose(1, 50), None, "", "Ünï <|endoftext|> x", prose(2, 3000)], tokenizer("word_bpe_49k.json")
    write_token_files(table(spark, texts), file, f"{scratch}/tokens", end_id=1)
    own, start = Tokenizer.from_file(file), 0
    for row in sorted(read_token_files(spark, f"{scratch}/tokens").collect()):
        ids = np.array([*own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert (row.start, 4 * row.n_tokens, zlib.crc32(row.tokens)) == (start, len(ids), zlib.crc32(ids))
        start += row.n_tokens


def test_languages(spark):
    rows = [("aa", " ".join(random.Random(k).choices(WORDS[:20], k=40))) for k in range(20)]
    rows += [("bb", " ".join(random.Random(k).choices(WORDS[20:], k=40))) for k in range(20)] + [(None, "kan"), ("aa", None)]
    langs, places = languages.train(spark.createDataFrame(rows, "lang string, text string"))
    texts = [" ".join(WORDS[3:9]), " ".join(WORDS[30:36]), None, "12 ?!"]
    got = sorted(languages.predict(table(spark, texts, "lang"), langs, places).collect())
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)


def test_any_number_of_languages(spark):
    made_up = {f"l{k:03}": ["".join(random.Random(100 * k + n).choices("abcdefghijklmnopqrstuvwxyz", k=7)) for n in range(30)] for k in range(130)}
    langs, places = languages.train(spark.createDataFrame([(k, " ".join(v)) for k, v in made_up.items()], "lang string, text string"))
    got = languages.predict(table(spark, [" ".join(v[5:20]) for v in made_up.values()], "lang"), langs, places).collect()
    assert [r.lang_pred for r in sorted(got)] == list(made_up)


def test_toxicity(spark):
    texts = [prose(k, 30) + (" vilething" if k % 3 == 0 else "") for k in range(120)] + [None, ""]
    labels = spark.createDataFrame([(k, k % 2, int(k % 3 == 0)) for k in range(90)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.toxic for r in toxicity.judge(table(spark, texts), labels).collect()}
    assert all(got[k] == (k % 3 == 0) for k in range(120)) and not got[120] and not got[121]
    assert toxicity.judge(table(spark, texts), labels.limit(0)).where("toxic").count() == 0


def test_url_rules_and_templates(spark):
    urls = ["http://A.net/x", "https://m.example.net/en/1?q", "http://example.net.org/en/2", None, "no host", "x://h#/en/"]
    urls += [f"http://shop.example.com/spam/{k}" for k in range(40)] + [f"http://shop.example.com/news/{k}" for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = F.when(F.col("page_id") % 2 == 0, F.when(F.col("url").contains("/spam/"), False).when(F.col("url").contains("/news/"), True))
    got = {r.page_id: r for r in url_filter.filter_urls(pages, url_filter.SITE_RULES, judged).collect()}
    assert [(got[k].host, got[k].path, got[k].rule, got[k].verdict) for k in range(6)] == [
        ("a.net", "/x", "net/", "block"), ("m.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net.org", "/en/2", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("h", "", None, "allow")]
    assert {got[k].verdict for k in range(6, 46)} == {"block"} and {got[k].verdict for k in range(46, 86)} == {"allow"}


def test_urls_are_not_blocked_for_their_neighbours(spark):
    urls = [f"http://big.example.com/{part}/{k}" for part in ["de", *(f"part{n}" for n in range(59))] for k in range(6)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.filter_urls(pages, url_filter.SITE_RULES).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(6)) and len(got) == len(urls)
    judged = F.when(F.col("page_id").isin(10, 20), False)
    assert {r.page_id for r in url_filter.filter_urls(pages, (), judged).collect() if r.verdict == "block"} == {10, 20}


def test_pages_of_a_thin_section_are_blocked(spark, scratch):
    """Made-up pages: one section holds little but links, and few of its pages are looked at."""
    link, text = "<a href='/x'>Some words to click on.</a> ", f"<p>{prose(1, 60)}</p>"
    rows = [(k, f"http://site.example.com/{part}/{k}", f"<html><script>var {'x' * 500};</script>{link * 9}{text if part == 'news' else ''}</html>")
            for k, part in enumerate(["tags", "news"] * 200)]
    spark.createDataFrame([*rows, (-1, "http://site.example.com/empty", None)], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r.verdict for r in url_filter.corpus_url_filter(spark, scratch).collect()}
    assert got == {k: "block" if "/tags/" in url else "allow" for k, url, _ in rows} | {-1: "allow"}


def test_url_sections_are_told_apart_at_any_depth(spark):
    urls = [f"http://deep.example.com/a/b/c/d/{part}/{k}" for part in ("spam", "news") for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = F.when(F.col("page_id") % 4 != 0, F.col("url").contains("/news/"))
    got = url_filter.filter_urls(pages, (), judged).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(40)) and len(got) == 80
    assert {r.template for r in got} == {"/a/b/c/d/spam/*", "/a/b/c/d/news/*"}


def test_reply_trees(spark):
    trap = r"\### x: </turn> \h"
    rows = [(1, 1, None, "user", trap, 1.0), (1, 2, 1, "assistant", "bad", 0.0), (1, 3, 1, "assistant", trap, 3.0),
            (1, 4, 3, None, None, 2.0), (2, 7, 99, "a: b", "alone", None)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = conversations.format_conversations(messages).select(
        "tree_id", conversations.read_turns(F.col("formatted")).alias("turns"),
        conversations.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {r.tree_id: ([tuple(t) for t in r.turns], r.learned) for r in found.collect()}
    assert got == {1: ([("user", trap), ("assistant", trap), ("", "")], trap), 2: ([("a: b", "alone")], "")}


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p", ""),
    ("<body><nav><a href=x>Home</a></nav><article><h1>T</h1><p>A &amp; b\n c.<p>Ok.</article><footer>&copy; x</footer>", "T\nA & b c.\nOk."),
    ("<article><p>Text here.</p><div class='comments'><p>A reader's long comment, with many words in it.</p></div></article>", "Text here."),
    ("<article><p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math> holds.</article>", "So x=2 holds."),
    ("<body class='single no-sidebar'><nav>Home</nav><p>Some prose, as it is.</p></body>", "Some prose, as it is."),
    ("<article class='comments-open'><p>Text here.</p><article class='comment'><p>A reader's comment.</p></article></article>", "Text here."),
    ("<form id=form1><div class='nav'>Home</div><div class='with-sidebar'><h1>T</h1><p>Some prose, as it is, with enough words to carry its title.</p></div></form>",
     "T\nSome prose, as it is, with enough words to carry its title."),
    ("<form><nav>Home</nav><p>Some prose, as it is, on a page without any heading.</p></form>", "Some prose, as it is, on a page without any heading."),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_main_text_of_a_table(spark):
    pages = spark.createDataFrame([(1, "<article><p>a b.</p></article>"), (2, None)], "page_id long, html string")
    assert [r.text for r in sorted(main_text.extract_main_text(pages).collect())] == ["a b.", ""]


def test_encoded_texts_of_a_slice():
    definition = bpe.read_definition(tokenizer("byte_bpe_50k.json"))
    ids, starts = bpe.encode_texts(pa.array(["x", "the cat", None])[1:], definition)
    assert starts.tolist() == [0, len(ids), len(ids)]
