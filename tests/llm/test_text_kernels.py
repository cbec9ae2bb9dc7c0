"""Array code against plain Python versions, on small rows with odd cases."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pricefold.llm.decontaminate import BenchmarkWindows, suffix_array
from pricefold.llm.exactdedup import golomb_decode, golomb_encode, squeeze
from pricefold.llm.maintext import main_text
from pricefold.llm.packing import _pack, best_fit_decreasing
from pricefold.llm.pieces import load_model, read_model
from pricefold.llm.textkernel import ALPHANUMERIC, hash_words, text_buffer

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_decoded_text_equal_the_library(model_path):
    import sentencepiece
    library, tables = sentencepiece.SentencePieceProcessor(model_file=model_path), load_model(read_model(model_path))
    draw = random.Random(3)
    parts = ["a", "b", "e", "th", "er", "▁", " ", "  ", "\n", "ing", "é", "中", "\U0001f600", "0", "==", "/", "--", "\t", "\r"]
    texts = ["", " ", "  a  b ", "<s>", "<0x41>", "a" * 3000, "\x00", "\n\n "]
    texts += ["".join(draw.choice(parts) for _ in range(draw.randint(1, 80))) for _ in range(3000)]
    expected = library.encode(texts, add_bos=True, add_eos=True)
    ids, offsets = tables.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected
    assert [d.decode() for d in tables.decode(ids, offsets)] == library.decode(expected)


def test_golomb_code_round_trip():
    for size in (0, 1, 2, 1000):
        values = np.unique(np.random.default_rng(size).integers(0, 2**60, size, dtype=np.uint64))
        assert (golomb_decode(len(values), *golomb_encode(values)) == values).all()


def test_squeeze_equals_the_pattern():
    for text in ("", " ", " \n a\t\tb ", "a\x0b\x0cb\r\n", "\xa0 x"):
        assert squeeze(text.encode()).decode() == re.sub("[\x20\x09-\x0d]+", " ", text)


def test_benchmark_windows_equal_brute_force():
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(SMALL))
    draw = random.Random(1)
    for _ in range(60):
        letters = ["a", "B", "c", "É"][:draw.randint(1, 4)]
        docs = [" ".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(5)] + ["", None]
        items = ["-".join(draw.choice(letters) for _ in range(draw.randint(0, 9))) for _ in range(5)] + [docs[0][:40], None]
        index = BenchmarkWindows([str(i) for i in range(len(items))], [t or "" for t in items], 5)
        hashes, rows = hash_words(*text_buffer(pa.array(docs, pa.string())), ALPHANUMERIC)
        place, length, item, _ = index.find(hashes, rows)
        row = np.searchsorted(rows, place, side="right") - 1
        for d, text in enumerate(docs):
            own, hit, found = words(text), set(), set()
            for i, t in enumerate(items):
                sought = words(t)
                size = min(5, len(sought))
                for s in range(len(sought) - size + 1 if size else 0):
                    for k in range(len(own) - size + 1):
                        if own[k:k + size] == sought[s:s + size]:
                            hit |= set(range(k, k + size))
                            found.add(i)
            mine = {w - rows[d] for a, n in zip(place[row == d], length[row == d]) for w in range(a, a + n)}
            assert (mine, set(item[row == d].tolist())) == (hit, found)


def test_suffix_array_orders_every_position():
    draw = np.random.default_rng(5)
    for _ in range(100):
        words = draw.integers(1, draw.integers(2, 6), draw.integers(0, 80)).astype(np.uint64)
        depth = int(draw.integers(1, 14))
        order = suffix_array(words, depth).tolist()
        assert sorted(order) == list(range(len(words)))
        runs = [words[i:i + depth].tolist() for i in order]
        assert runs == sorted(runs)


def test_packing_is_best_fit_and_loses_nothing():
    draw = np.random.default_rng(0)
    for _ in range(60):
        capacity = int(draw.integers(1, 40))
        lengths = draw.integers(1, capacity + 1, int(draw.integers(0, 60)))
        free = []
        for size in sorted(lengths.tolist(), reverse=True):
            fits = [(f, i) for i, f in enumerate(free) if f >= size]
            if fits:
                free[min(fits)[1]] -= size
            else:
                free.append(capacity - size)
        loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths, len(free))
        assert sorted(free) == sorted((capacity - loads).astype(int).tolist())
    offsets = np.r_[0, np.cumsum([3, 25, 1, 10, 7])]
    packed = _pack(np.arange(46, dtype=np.int32), offsets, pa.array([10, 11, 12, 13, 14]), 10, -1).to_pylist()
    segments = [(d, r["input_ids"][a:b], r["position_ids"][a:b]) for r in packed
                for d, a, b in zip(r["doc_ids"], r["cu_seqlens"][:-1], r["cu_seqlens"][1:])]
    assert sorted(i for _, ids, _ in segments for i in ids) == list(range(46))
    assert all(places == list(range(len(ids))) for _, ids, places in segments)


def test_main_text_keeps_the_article_only():
    # A made-up page.
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
    <nav><a href=x>Home</a></nav><main><article><h1>Title &amp; more</h1><p>The first of the paragraphs is a long one, and it says
    that there is a lot to read in this article.<p class="ad">Buy it</p><p>Short.</p><ul><li><a href=1>Link</a><li>Point two</ul>
    <script>if(a<b){"</p>"}</script></article><section id="comments"><p>The best of the articles that I have read on this site, and
    it was a pleasure to read it.</p></section></main><form>Search</form><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == ("Title & more The first of the paragraphs is a long one, and it says that there is a lot to read "
                               "in this article. Short. Point two")
    assert [main_text(p) for p in ("", " ", "<", "<p>Hello", "<!--")] == ["", "", "<", "Hello", ""]


def test_marks_on_wrappers_do_not_reach_the_article():
    text = "The first of the paragraphs is a long one, and it says that there is a lot to read in this article."
    for before, after in (("<body class='home has-sidebar'>", ""), ("<body class=sidebar>", ""), ("<div class='no-sidebar'>", "</div>"),
                          ('<div id="page" class="header-fixed">', "</div>"), ("<div class=sidebar><article>", "</article></div>"),
                          ("<main><div class=sidebar-left><article>", "</article></div></main>"), ("<form><main>", "</main></form>")):
        assert main_text(f"{before}<p>{text}</p>{after}") == text
    for name in ("sidebar", "left-sidebar x", "a cookie-notice", "site_footer", "ad-slot-3", "menu2"):
        assert main_text(f'<article><p>{text}</p><div class="{name}"><p>{text}</p></div></article>') == text


def test_pages_in_languages_without_stop_words_keep_their_paragraphs():
    # Made-up pages without an article element.
    for text in ("Сегодня утром в городе открылась новая библиотека, куда жители смогут приходить каждый день до позднего вечера.",
                 "今天早上市中心新图书馆正式开放，居民每天都可以来这里阅读，直到深夜。" * 3,
                 "Dzisiaj rano w centrum miasta otwarto nową bibliotekę, do której mieszkańcy mogą przychodzić codziennie."):
        page = f"<nav><a href=x>{text}</a></nav><div><p>{text}</p><p>{text}</p></div><p><a href=y>{text}</a></p><footer>{text}</footer>"
        assert main_text(page) == f"{text} {text}"


def test_pages_cut_off_inside_a_tag_end_quickly():
    for page in ("<p>Text<a " + 'x="1" ' * 5000, "<p>Text<a " + "x='\"' " * 5000, "<p>Text<a b='" + "<" * 5000):
        assert main_text(page).startswith("Text")


def test_what_belongs_to_an_article_stays_and_comments_go():
    # Made-up pages.
    text = "The first of the paragraphs is a long one, and it says that there is a lot to read in this article."
    goods = "Flour 500 g, butter 250 g, sugar 200 g, eggs 4, milk 100 ml, vanilla 1 pod, baking powder 10 g, salt 1 pinch"
    assert main_text(f"<header>Site</header><article><header><h1>Title</h1></header><p>{text}</p></article>") == f"Title {text}"
    for name in ("user-comments", "reader-comments", "comment-respond", "fb-comments", "blog-comments", "comments"):
        assert main_text(f'<div><p>{text}</p></div><section class="{name}"><p>{text}</p></section>') == text
    for name in ("has-comments", "post comments-open"):
        assert main_text(f'<article class="{name}"><p>{text}</p></article>') == text
    assert main_text(f"<nav><a href=x>Home</a></nav><div><p>{goods}</p></div><div><p>{text}</p></div>") == f"{goods} {text}"
