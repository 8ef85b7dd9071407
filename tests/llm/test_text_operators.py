"""The text operators against plain Python on a few made-up documents."""

import hashlib
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickscope.llm import (
    language_model, quality_rules, secrets, surrogates,
    token_files, url_filter,
)

WHITE = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def same(got, want):
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, want), key=key)


def test_prose_is_kept_noise_and_menus_are_not():
    judge = quality_rules.judge()
    rng = np.random.default_rng(2)
    parts = ["the", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "ti", "st", "ar", "al", "le"]
    for n in (80, 400, 3000):  # words of one to four made-up syllables
        assert judge(" ".join("".join(rng.choice(parts, rng.integers(1, 5))) for _ in range(n)).encode())[-1]
    noise = np.random.default_rng(1).integers(33, 127, 6000, dtype=np.uint8).tobytes()
    assert not judge(b" ".join(noise[i:i + 9] for i in range(0, 6000, 9)))[-1]
    assert not judge(" | ".join(f"Section {i} of page" for i in range(400)).encode())[-1]


def test_random_tokens_are_told_from_words(spark):
    # Made-up keys beside made-up identifiers.
    rng = np.random.default_rng(3)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(list(alphabet), 44)) for _ in range(60)]
    names = ["_".join(rng.choice(["internal", "section", "report", "station", "entries", "listen"], 6)) for _ in range(60)]
    df = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + names)], "doc_id bigint, text string")
    found = {r.doc_id for r in secrets.find_secrets(df).where("n_random > 0").collect()}
    assert len(found & set(range(60))) >= 54 and not found - set(range(60))


def test_random_hex_keys_are_found(spark):
    # Made-up keys in capitals beside made-up numbers.
    rng = np.random.default_rng(6)
    keys = ["".join(rng.choice(list("0123456789ABCDEF"), 40)) for _ in range(60)]
    other = [f"{i:02}" * 20 for i in range(20)] + ["_".join(["report", "station", "entries", "listen", "section"])] * 60
    df = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + other)], "doc_id bigint, text string")
    found = {r.doc_id for r in secrets.find_secrets(df).where("n_random > 0").collect()}
    assert len(found & set(range(60))) >= 40 and not found - set(range(60))


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_each_distinct_word_is_looked_up_once_for_many_texts(kind):
    rng = np.random.default_rng(3)
    marks = np.frombuffer(b" \t\n\x0b\x0c\r\x1c\x85\xa0aBz", np.uint8)  # made-up texts, many of them not UTF-8
    texts = [bytes(rng.choice(marks, rng.integers(0, 12))) for _ in range(3000)]
    for start, some in ((0, [*texts, None, b""]), (7, texts)):
        want = [[*(text or b"").lower().split(), b"\n"] for text in some[start:]]
        lengths, places, words = language_model.tokens(pa.array(some, kind).slice(start))
        assert lengths.tolist() == [len(w) for w in want]
        assert words.take(pa.array(places)).to_pylist() == [w for each in want for w in each]
        asked = Counter()

        class Listed(dict):
            def get(self, word, default):
                asked[word] += 1
                return default

        language_model.look_up(words, Listed())
        assert {w for each in want for w in each} <= set(asked) and set(asked.values()) == {1}


def test_filter_returns_levels():
    rng = np.random.default_rng(4)
    grams, n = rng.integers(0, 1 << 48, 20_000, dtype=np.uint64), np.arange(20_000) % 9 + 1
    bits, counted, summed = language_model.build_segment(grams, n)
    means = np.divide(summed, counted, out=np.zeros(len(counted)), where=np.array(counted) > 0)
    held = language_model.Filter([(0, bits)], 1, means)
    wrong = held.read(grams, np.zeros(20_000, int)) != means[np.frexp(n.astype(float))[1]]
    unseen = held.read(rng.integers(0, 1 << 48, 20_000, dtype=np.uint64), np.zeros(20_000, int)) > 0
    assert wrong.mean() < 0.02 and unseen.mean() < 0.02


def test_as_many_words_as_allowed_have_exact_counts_on_all_workers(spark):
    counts = spark.createDataFrame([(n,) for n in (900, 50, 40, 40, 7, 1, 1, 1)], "n bigint")
    assert [language_model.listed_from(counts, 500, most) for most in (1, 2, 3, 4, 5, 7, 8)] == [500, 50, 50, 40, 7, 7, 1]


def test_stored_counts_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffled(), spark.conf.get(language_model.FREE_SHUFFLES, None)
    texts = spark.range(5000).selectExpr("cast(concat('a', id) as binary) as text")
    counts = language_model.stored_alone(language_model.word_counts(texts), "word-counts")
    for _ in range(50):
        if not (left := shuffled() - before):
            break
        time.sleep(0.2)
    assert not left and counts.count() == 5001
    assert spark.conf.get(language_model.FREE_SHUFFLES, None) == setting


def test_names_do_not_run_out(spark):
    # Made-up surnames, more than there are stand-ins of three syllables.
    names = ["Q" + "".join("bcdfghjklm"[int(c)] for c in f"{i:04}") for i in range(5000)]
    df = spark.createDataFrame([(i, f"Mr {n}") for i, n in enumerate(names)], "doc_id bigint, text string")
    assert len({r.text for r in surrogates.replace_personal_data(df).collect()}) == 5000


def test_known_words_serve_later_texts_in_any_case_and_before_marks():
    text = token_files.tokenizer_text()
    tokenizer = Tokenizer.from_str(text)
    for t in ("Word word. WORD, (word) word...", "a.b \"a\". a.'s don't. A-b! x's, é. É", "word.<|endoftext|> <|Word.", "a.\u0301 a)\u201d."):
        [ids] = token_files.serializer(text)([t.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(t, add_special_tokens=False).ids, token_files.END]
    known = token_files.known_chunks(text)
    assert b"word" in known and not known.keys() & {b"Word", b"WORD,", b"word..."}


def test_url_rules(spark):
    urls = [None, "", "mailto:x", "http://A.com/x?y", "http://a.com", "https://www.EXAMPLE.com/en/1#z", "http://b.example.com/en/",
            "http://example.net/fr/2", "http://xcom/", "http://shop.test/a", "x://h.net/es"]
    pages = spark.createDataFrame([(i, u, '<a href="http://example.net/">') for i, u in enumerate(urls)], "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.filter_urls(pages).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.com", "/x", "com/"), ("a.com", "", None),
        ("www.example.com", "/en/1", "www.example.com/en/"), ("b.example.com", "/en/", "example.com/en/"),
        ("example.net", "/fr/2", "net/fr/"), ("xcom", "/", None), ("shop.test", "/a", None), ("h.net", "/es", None)]
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_distrust_runs_against_links(spark):
    # Made-up hosts: "farm" links to the blocked host only, "friend" is linked from a trusted one.
    link = lambda host: f'<a href="https://{host}/">'
    pages = spark.createDataFrame(
        [(1, "http://bad.net/fr/1", ""), (2, "http://farm.test/", link("bad.net")), (3, "http://good.com/", link("friend.test")),
         (4, "http://friend.test/", None)], "page_id int, url string, html string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert got[2].distrust > 0 and got[2].trust == 0 and got[4].trust > 0 and got[4].verdict == "allow"


def test_distrust_of_a_link_farm_settles(spark):
    # Made-up hosts: a ring of 60, each linking to the next one and to the blocked host.
    pages = spark.createDataFrame(
        [(0, "http://bad.net/fr/1", ""), *[(i, f"http://farm{i}.test/", f'<a href="https://bad.net/"> <a href="https://farm{i % 60 + 1}.test/">')
                                           for i in range(1, 61)]], "page_id int, url string, html string")
    got = url_filter.filter_urls(pages).where("page_id > 0").collect()
    exact = url_filter.DAMPING / 2 / (1 - url_filter.DAMPING / 2)  # d = damping * (1 + d) / 2
    assert all(r.distrust == pytest.approx(exact, abs=0.01) and r.verdict == "block" for r in got)


def test_links_to_a_popular_blocked_host_count(spark):
    # Made-up hosts: many link to the blocked host only, one links to others as well.
    link = lambda *hosts: "".join(f'<a href="https://{host}/">' for host in hosts)
    pages = spark.createDataFrame(
        [(0, "http://bad.net/fr/1", ""), *[(i, f"http://farm{i}.test/", link("bad.net")) for i in range(1, 51)],
         (51, "http://news.test/", link("bad.net", "a.test", "b.test"))], "page_id int, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert [i for i in got if got[i] == "allow"] == [51]
