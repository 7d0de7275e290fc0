"""Text of web pages: the block reader on odd markup, and the network on pages it has not seen."""

import re

import numpy as np
import pytest

from eventlens.llm import html_text
from eventlens.llm.common import read_table
from eventlens.llm.html_blocks import text_blocks


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("", []),
        ("no markup &amp; 1 < 2", ["no markup & 1 < 2"]),
        ("<p>a&nbsp;b \n <b>c</b>d<p>e<script>x<p>y</script>f", ["a b cd", "ef"]),
        ("<ul><li>1<li>2<ul><li>3</ul><br>tail<!-- x --> z", ["1", "2", "3", "tail z"]),
        ("<table><tr><td>1<td>2<tr><th>3</table>end", ["1", "2", "3", "end"]),
        ("<head><title>t</title><style>p{}</style></head><body><p><b>left open<br><p>x</body>", ["left open", "x"]),
        ("</div></p><p>stray ends</i></p>", ["stray ends"]),
        ("<svg/>after<p>never closed <a href='", ["after", "never closed"]),
    ],
)
def test_blocks_of_odd_markup(html, texts):
    assert [text for _, text in text_blocks(html)] == texts


def test_paths_tell_elements_and_names():
    page = '<div class="cookieNotice main-2" id=x><p>a<p>b</div><li>c'
    assert text_blocks(page) == [(("div", ".cookie", ".notice", ".main", ".x", "p"), text) for text in "ab"] + [(("li",), "c")]


@pytest.fixture(scope="module")
def model():
    return html_text.fit()


def test_network_labels_unseen_layouts(model):
    blocks, labels = zip(*html_text.composed_pages(400, seed=77))
    found = model.probabilities([html_text.block_vectors(page) for page in blocks])
    right = [np.array_equal(scores > 0.5, label > 0.5) for scores, label in zip(found, labels)]
    assert np.mean(right) > 0.95


def test_articles_of_the_given_pages_are_whole(spark, sf001, model):
    pages = read_table(spark, sf001, "pages")
    found = {row.page_id: (row.text, row.n_chars) for row in html_text.extract_text(pages, model).collect()}
    assert len(found) == pages.count()
    for row in pages.collect():
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        text = " ".join(text for _, text in text_blocks(article))
        assert found[row.page_id] == (text, len(text))


def test_odd_rows(spark, model):
    prose = "<p>" + "word and word again, " * 20000 + "end.</p>"
    rows = [(1, None, None, "own"), (1, None, None, "own"), (None, "u", "", "own"), (2, "u", "<nav><a href=x>Home</a></nav>" + prose, "own")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((row.page_id or 0, row.n_chars) for row in found.collect()) == [(0, 0), (1, 0), (1, 0), (2, 20000 * 21 + 4)]
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string"), model).collect() == []
