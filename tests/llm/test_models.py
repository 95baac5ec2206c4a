"""Learned models: held-out accuracy on small corpora that the tests write."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from stardeck.llm import html_text, passage_quality, toxicity
from stardeck.llm.page_blocks import page_blocks

WORDS = [a + b for a in "ba ce di fo gu ha ke li mo nu".split() for b in "ra te si lo mu ndar stel vik".split()]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


def test_toxic_words_are_learned_and_recognized_in_disguise(spark, odd_documents):
    # The insults are made up for the test.
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        text = list(rng.choice(WORDS, 80))
        if i % 4 == 0:
            text[rng.integers(80)] = rng.choice(["blorpen", "blorpish", "zogwit"])
        rows.append((" ".join(text), int(i % 4 == 0)))
    lexicon = toxicity.fit_lexicon(labelled(spark, rows[:300]))
    assert {term for term, _ in lexicon.terms} == {"bior", "zogw"}
    scores = toxicity.score_texts([text for text, _ in rows[300:]], lexicon)
    assert ((scores >= toxicity.THRESHOLD) == [label == 1 for _, label in rows[300:]]).all()
    assert (toxicity.score_texts(["you b10rpen", "a zоgwіt", "Z​OGWIT!"], lexicon) >= toxicity.THRESHOLD).all()
    excused = toxicity.Lexicon(lexicon.terms, ("zogwit fisher",), lexicon.slope, lexicon.offset)
    assert toxicity.score_texts(["a zogwit fisher", None, ""], excused).max() < toxicity.THRESHOLD
    assert odd_documents.where(toxicity.toxicity(F.col("text"), lexicon) < toxicity.THRESHOLD).count() == odd_documents.count()
    assert toxicity.fit_lexicon(labelled(spark, [])).terms == ()


def test_attention_finds_the_bad_passage(spark, odd_documents):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(400):
        text = [w.capitalize() if k % 9 == 0 else w for k, w in enumerate(rng.choice(WORDS, rng.integers(70, 900)))]
        if i % 2:
            at = rng.integers(0, len(text) - 60)
            text[at : at + 60] = [f"{w}$$$" for w in text[at : at + 60]]
        rows.append((" ".join(text), int(i % 2 == 0)))
    model = passage_quality.fit_quality(labelled(spark, rows[:300]))
    scores = model.scores(text for text, _ in rows[300:])
    assert np.mean((scores >= passage_quality.THRESHOLD) == [label == 1 for _, label in rows[300:]]) >= 0.95
    scored = odd_documents.select("text", passage_quality.quality(F.col("text"), model).alias("q")).collect()
    assert all(0 <= row.q <= 1 for row in scored) and len({round(row.q, 9) for row in scored if not (row.text or "").strip()}) == 1
    assert passage_quality.fit_quality(labelled(spark, [])).scores(["x"])[0] == pytest.approx(0.5, abs=0.2)


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href=/>Home</a></li><li><a>News</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>{0}</h1><p>{1} &amp; <b>{2}</b>,
 {3}<p>{4}.</p><div class="ad">{5}</div><p>{6}</p></article><div class="comments"><p>{7}</p></div><footer>&copy; {8}</footer></body></html>"""


def test_article_is_extracted(spark):
    rng = np.random.default_rng(10)
    pages, want = [], []
    for _ in range(60):
        part = [" ".join(rng.choice(WORDS, rng.integers(5, 40))) for _ in range(9)]
        pages.append((PAGE.format(*part),))
        want.append("\n".join([part[0], f"{part[1]} & {part[2]}, {part[3]}", f"{part[4]}.", part[6]]))
    pages += [(None,), ("",), ("<p",), ("<div>" * 3000,)]
    rows = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "i int, html string")
    labeller = html_text.fit_labeller(rows)
    got = [row.t for row in rows.select("i", html_text.main_text(F.col("html"), labeller).alias("t")).orderBy("i").collect()]
    assert np.mean([a == b for a, b in zip(got, want)]) >= 0.9
    assert got[60] == got[61] == got[63] == ""


def test_blocks_of_broken_markup():
    blocks = page_blocks("a<br>b <i>c</i>&nbsp;d<ul><li>x<li class='k'>y</ul><!-- p --><style>p{}</style><p>1 < 2<p>z")
    assert [block.text for block in blocks] == ["a b c d", "x", "y", "1 < 2", "z"]
    assert blocks[2].path.names() == ("ul", "li", ".k")


def test_text_after_an_empty_svg_stays():
    page = "<p>a<svg class='icon'/> b</p><svg><text>drawn</text></svg><article>c</article>"
    assert [block.text for block in page_blocks(page)] == ["a b", "c"]


def test_broken_and_deep_pages_take_linear_time():
    """A megabyte each; with a search that starts again at every tag they would take minutes."""
    start = time.monotonic()
    for part in ("<a ", '<a ">" ', '<a =">" ', "<!", "<script ", "<svg ", "</x", "<a = "):
        page_blocks(f"<p>kept</p>{part * (1_000_000 // len(part))}")
    nested = page_blocks("<div class='x'>text" * 20_000 + "</p>" * 20_000)
    assert len(nested) == 20_000 and len(nested[9].path.names()) == 20
    assert html_text.block_vectors(nested).shape[0] == 20_000
    assert time.monotonic() - start < 20


def test_markup_that_never_ends():
    assert [block.text for block in page_blocks('<p title="a > b">x</p>y <b')] == ["x", "y"]
    assert [block.text for block in page_blocks('<p class="a"">x</p>')] == ["x"]
