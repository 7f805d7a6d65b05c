"""Operators on embeddings and web pages; all vectors and pages are made up for the tests."""

from __future__ import annotations

import time

import numpy as np

from solarlake.llm import near_vectors, page_text


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", 40)
    draw = np.random.default_rng(2)
    base = draw.standard_normal((60, 32))
    near = base[:1] + 0.05 * draw.standard_normal((150, 32))
    x = np.concatenate([base, near, base[5:9], 3 * base[9:11]])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= near_vectors.MIN_COSINE
    odd = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [float("inf")] + [0.0] * 31]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i].component_id == 0 for i in range(60, 210)) and got[210].component_id == 5
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


PAGE = (
    "<html><head><title>T</title></head><body><header>Top</header><nav><a>Menu</a></nav>{before}"
    "{body}<div class='comments'><p>Nice!</p></div><footer>&copy; us</footer></body></html>"
)


def test_articles_lose_everything_around_them():
    page = PAGE.format(before="<p>Notice</p>", body="<article><h1>A &amp;amp; b</h1><p>One <b>bo</b>ld<p>two\n  three<script>x()</script></article>")
    assert page_text.main_text(page, set()) == "A &amp; b One bold two three"


def test_text_that_a_host_repeats_is_template(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.format(before="<p>All rights reserved</p>", body=f"<p>Story {i}</p>")) for i in range(5)]
    pages += [(9, None, None), (10, "x", ""), (11, "http://b.example/", PAGE.format(before="<p>All</p>", body="<p>alone</p>"))]
    got = {r.page_id: r for r in page_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in range(5)] == [f"Story {i}" for i in range(5)]
    assert got[9].text == got[10].text == "" and got[11].text == "All alone" and got[11].n_chars == 9


def test_template_reaches_into_main_and_text_outside_it_stays(spark):
    body = "<main><p>Prices include tax</p><p>Story {0}</p><p>Call us</p></main><p>More of story {0}</p>"
    pages = [(i, f"http://a.example/{i}", PAGE.format(before="", body=body.format(i))) for i in range(5)]
    got = page_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} More of story {i}" for i in range(5)}


def test_only_classes_in_order_and_in_fixed_slots_are_template():
    assert page_text.deduced([[1, 2, 3], [1, 2, 3, 9], [1, 2, 9, 3]]) == {1, 2, 3}
    assert page_text.deduced([[1, 2, 3, 9], [1, 9, 2, 3], [1, 2, 3, 9]]) == {1, 2, 3}
    assert page_text.deduced([[1, 5, 5, 2], [1, 5, 2], [1, 2]]) == {1, 2, 5}


def test_names_drop_no_element_with_an_article():
    article = "<article class='post no-comments'><div class='article-header'><h1>Head</h1></div><p>Body</p></article>"
    for name in ("has-sidebar", "header-layout", "content"):
        page = f"<body><div class='{name}'>{article}<div class='sidebar'>Links</div></div></body>"
        assert page_text.main_text(page, set()) == "Head Body"
        assert page_text.main_text(page, {0}) == "Head Body"
        assert page_text.main_text(f"<div class='{name}'><p>Plain</p></div>", set()) == "Plain"


def test_articles_shown_at_several_addresses_stay_whole(spark):
    article = "<article><h1>Rain ahead</h1><p>It will rain in the north until noon.</p><p>Updated {0}:00</p></article>"
    pages = [(i, f"http://a.example/{i}", PAGE.format(before="<p>Notice</p>", body=article.format(i))) for i in range(4)]
    got = page_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Rain ahead It will rain in the north until noon. Updated {i}:00" for i in range(4)}


def test_large_hosts_are_split_alike(spark, monkeypatch):
    body = "<p>All rights reserved</p><div>{0}</div><p>Story {1}</p>"
    rows = [(i, f"http://a.example/{i}", PAGE.format(before="<p>Hi</p>" * (i % 3), body=body.format("Ad" * (i % 2), i))) for i in range(40)]
    pages = spark.createDataFrame([*rows, rows[0], (None, None, None)], "page_id long, url string, html string")
    whole = sorted(map(str, page_text.page_texts(pages).collect()))
    monkeypatch.setattr(page_text, "PAGES_TOGETHER", 3)
    monkeypatch.setattr(page_text, "ORDERS_TOGETHER", 4)
    assert sorted(map(str, page_text.page_texts(pages).collect())) == whole and len(whole) == 42
    assert page_text.page_texts(pages.limit(0)).count() == 0


def test_reading_takes_time_in_proportion_to_length():
    for piece in ("<a ", "<a href='", "<!", "</a ", "<div class=menu>x", "<p =\"", "</b", "<div></p>"):
        start = time.process_time()
        list(page_text.blocks(piece * 100_000))
        assert time.process_time() - start < 5, piece
    assert page_text.main_text("<p>if a <b and c", set()) == "if a <b and c"
