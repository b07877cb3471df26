"""Main text of web pages: the tree, the probabilities, held-out pages and pages written by hand."""

import itertools
import re

import numpy as np
import pytest

from scanledger.llm import main_text
from scanledger.llm.labelled_pages import labelled_pages
from scanledger.llm.page_tree import parse


@pytest.fixture(scope="module")
def model():
    return main_text.learn(labelled_pages())


def blocks(html):
    return [node.text for node in parse(html) if node.text]


def test_blocks_end_where_a_browser_ends_them():
    assert blocks("<p>one <b>two</b>\n three<p>four<br>five<div>six</p>seven</div>") == ["one two three", "four five", "six", "seven"]
    assert blocks("<ul><li>a<li>b<ul><li>c</ul>d</ul>e") == ["a", "b", "c", "d", "e"]
    assert blocks("<table><tr><td>1<td>2<tr><td>3</table>x") == ["1", "2", "3", "x"]
    assert blocks("a &amp;lt; b&nbsp;&copy; &#x1F389; 1 < 2") == ["a &lt; b © 🎉 1 < 2"]
    assert blocks("x<!-- y --><script>if (a < b) '</p>'</script>z<style>p{}</style><!-- never closed <p>no") == ["xz"]
    assert blocks("x<div class='never closed") == ["x"]
    assert blocks("") == blocks("  <p></p>") == []


def test_beliefs_are_the_exact_marginals(model):
    nodes = parse("<div class='post'><h1>Title</h1><p>Some words, and more.</p></div>")
    trees = main_text.forest([nodes], model.looks)
    unary = np.stack([np.bincount(trees.node, w[trees.look], len(nodes)) for w in model.weights.T], axis=1)
    expect, total = np.zeros((len(nodes), 3)), 0
    for states in itertools.product(range(3), repeat=len(nodes)):
        weight = np.exp(sum(unary[i, s] + (model.pairs[trees.is_text[i], states[nodes[i].parent], s] if i else 0) for i, s in enumerate(states)))
        total += weight
        expect[np.arange(len(nodes)), states] += weight
    assert np.allclose(main_text.beliefs(trees, model)[0], expect / total)


def test_held_out_pages(model):
    pages, right, found, there = labelled_pages(200, seed=2), 0, 0, 0
    for page, text in zip(pages, main_text.main_texts([re.sub(' data-main="[a-z]+"', "", page) for page in pages], model)):
        nodes = parse(page)
        own = [node.text for node, state in zip(nodes, main_text.labels(nodes)) if node.text and state == main_text.MAIN]
        got = text.split("\n\n") if text else []
        right, found, there = right + len(set(own) & set(got)), found + len(set(got)), there + len(set(own))
    assert right / found > 0.95 and right / there > 0.95


ARTICLE = ["A river in spring", "The water rose again, and nobody had seen the like.", "Why?", "Snow, mostly; and rain that didn't end for nine days.",
           "The boats", "One", "Two & three"]
INSIDE = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><h2>{}</h2><ul><li>{}</li><li>{}</li></ul>".format(*[x.replace("&", "&amp;") for x in ARTICLE])
COMMENTS = "<p>Ann wrote: I was there, and it was much worse than you say.</p><p>Bo: Thank you for this. I liked it.</p>"
# Made-up pages of common layouts.
PAGES = [
    f"<body><header><a href='/'>Home</a></header><nav><a href='/a'>News</a> <a href='/b'>Sport</a></nav><article>{INSIDE}</article><footer>© 2024 The Paper</footer>",
    f"""<body><div class="cookie-notice">We use cookies to make this page better. Do you agree?<button>Yes</button></div><div id="wrap"><div class="content">{INSIDE}</div>
    <div class="sidebar"><h3>Latest</h3><ul><li><a href="/1">A storm at sea</a></li><li><a href="/2">The new bridge opens today</a></li></ul></div></div>
    <div id="comments"><h3>Comments</h3>{COMMENTS}</div><form class="newsletter"><p>Get our letter each week.</p><input><button>Go</button></form></body>""",
    f"""<main>{INSIDE}<aside class="ad">Buy boats now. They float, and they are cheap.</aside><section class="comments">{COMMENTS}</section></main>
    <div class="footer"><p>All rights reserved.</p></div>""",
    f"<div id=main><div class='post'>{INSIDE}</div></div><div class='related'><ul><li><a href=/x>More on rivers and lakes</a></ul></div>",
]


@pytest.mark.parametrize("page", PAGES)
def test_common_layouts(model, page):
    assert main_text.main_texts([page], model)[0].split("\n\n") == ARTICLE


def test_extracts_every_row(spark, tmp_path):
    rows = [(1, "u", PAGES[0], "x"), (1, "u", PAGES[0], "x"), (None, None, None, None), (2, "u", "", "x"), (3, "u", "<p>", "x"),
            (4, "u", "<article>" + "<p>Long texts are kept whole, word by word.</p>" * 20_000 + "</article>", "x"), (5, "u", "<div>" * 3000 + "deep", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = main_text.extract_pages(spark, str(tmp_path)).collect()
    assert sorted((r.page_id or 0, r.n_chars) for r in got if r.page_id != 5) == [(0, 0), (1, len("\n\n".join(ARTICLE))),
        (1, len("\n\n".join(ARTICLE))), (2, 0), (3, 0), (4, 20_000 * 42 - 2)] and len(got) == 7
    assert main_text.extract(pages.limit(0), main_text.learn(labelled_pages(5))).columns == ["page_id", "url", "text"]
    assert main_text.extract(pages.limit(0), main_text.learn(labelled_pages(5))).count() == 0
