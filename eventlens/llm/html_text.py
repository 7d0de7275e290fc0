"""The main text of web pages: every block judged by a recurrent network that sees the whole page.

The network reads a page's blocks in both directions. A block is a vector of its
tag path (elements with the words of their classes and ids) and of its words,
both hashed. It is trained on pages composed here, in which the role of every
block is known: articles in many kinds of markup among menus, notices, adverts,
forms, sidebars, comments and footers.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import recurrent
from eventlens.llm.html_blocks import text_blocks

#: Hashed places for the elements of a path, for its last element, and for words.
PATH, LAST, WORDS = 512, 128, 64
WIDTH = PATH + LAST + WORDS + 2
#: Pages composed for training.
TRAINING_PAGES = 2000
#: Characters that stand around words.
_EDGES = ".,;:!?\"'()[]«»„“”…"


@lru_cache(maxsize=1 << 16)
def _path_places(path: tuple[str, ...]) -> tuple[int, ...]:
    last = path[max((i for i, part in enumerate(path) if part[0] != "."), default=0) :]
    return (*{zlib.crc32(part.encode()) % PATH for part in path}, *{PATH + zlib.crc32(part.encode()) % LAST for part in last})


def block_vectors(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row of features for each block: path, words, and how long it is."""
    rows = np.zeros((len(blocks), WIDTH), np.float32)
    for row, (path, text) in zip(rows, blocks):
        row[list(_path_places(path))] = 1
        words = text.lower().split()
        places = [zlib.crc32(word.strip(_EDGES).encode()) % WORDS for word in words]
        counts = np.bincount(places, minlength=WORDS)
        row[PATH + LAST : -2] = counts / max(1.0, float(np.sqrt(counts @ counts)))
        row[-2:] = np.log1p(len(words)) / 5, text[-1] in ".!?…"
    return rows


# Words that pages of four languages use around their articles.
MENU = "Home News Sport Kontakt Contact About Blog Shop Login Anmelden Startseite Accueil Inicio Archive Themes Politik Culture Video Podcast Jobs Hilfe Help Aide Ayuda".split()
NOTICES = (
    "We use cookies to improve this site.", "Accept all cookies", "Wir verwenden Cookies. Einverstanden?", "Nous utilisons des cookies pour ce site.",
    "Usamos cookies propias y de terceros.", "Please enable JavaScript.", "You have 2 free articles left this month.",
)
FORMS = (
    "Subscribe to our newsletter", "Your e-mail address", "Search", "Suche", "Newsletter abonnieren", "Abonnez-vous", "Suscríbete al boletín", "Password", "Send", "Leave a reply",
)
FOOTERS = (
    "All rights reserved.", "Privacy policy", "Terms of use", "Impressum", "Datenschutz", "Mentions légales", "Aviso legal", "Alle Rechte vorbehalten.", "Powered by our own software",
)
ASIDES = ("Related articles", "Most read", "Read also", "Mehr zum Thema", "À lire aussi", "Te puede interesar", "Advertisement", "Anzeige", "Share this", "Tags", "Trending")
REMARKS = ("Reply", "3 comments", "Antworten", "Répondre", "Responder", "says:", "2 days ago", "Report")

# Class names and ids by the role of what they mark.
NAMES = {
    "main": "content main-content article post entry-content post-body story article-body text page-content single body-copy",
    "menu": "menu nav navbar navigation main-menu breadcrumb breadcrumbs topnav links",
    "header": "header site-header masthead top-bar branding logo",
    "footer": "footer site-footer bottom colophon copyright foot",
    "ad": "ad ads advert advertisement banner-ad sponsored promo adsbox ad-slot",
    "notice": "cookie cookie-notice notice consent alert banner popup gdpr paywall",
    "side": "sidebar side widget related recommended more-links rail teaser trending",
    "form": "form search newsletter signup subscribe login-form comment-form",
    "share": "share social sharing tags meta byline",
    "remarks": "comments comment comment-list discussion replies disqus reader-comments responses",
}


class _Composer:
    """Composes one page after another; the blocks of an article carry a mark in their text."""

    MARK = "\x01"

    def __init__(self, seed: int) -> None:
        self.pick = random.Random(seed)
        self.syllables = [a + b for a in "b d f k l m n r s t th w sch é ch".split() for b in "a e i o u en er on ä ón".split()]
        self.weights = [1 / (i + 2) for i in range(300)]

    def chance(self, share: float) -> bool:
        return self.pick.random() < share

    def prose(self, least: int, most: int) -> str:
        words = self.pick.choices(self.vocabulary, self.weights, k=int(least * (most / least) ** self.pick.random()))
        if self.chance(0.03):
            words = words[:2] + words[2:3] * 10 * len(words)  # junk: one word over and over
        if self.chance(0.1):
            words = [word + self.pick.choice(["%%%", "###", "***", "&&&"]) for word in words]
        ends = self.pick.choices((" ", ", ", ". "), (8, 1, 1), k=len(words))
        text = "".join(word + end for word, end in zip(words, ends)).strip(" ,.")
        return escape(text.capitalize()) + ("." if self.chance(0.8) else "")

    def named(self, role: str) -> str:
        name = self.pick.choice(NAMES[role].split())
        return f' {self.pick.choice(["class", "class", "id"])}="{name}"'

    def element(self, role: str, tags: str, inner: str) -> str:
        """``inner`` in an element that tells its role by its tag, its name or both."""
        plain, telling = "div", self.pick.choice(tags.split())
        tag = telling if self.chance(0.6) else plain
        name = self.named(role) if tag == plain or self.chance(0.5) else ""
        return f"<{tag}{name}>{inner}</{tag}>"

    def links(self, words: list[str] | None = None) -> str:
        labels = [self.pick.choice(MENU) if self.chance(0.4) else self.prose(1, 8) for _ in range(self.pick.randint(2, 9))] if words is None else words
        links = [f'<a href="/{i}">{label}</a>' for i, label in enumerate(labels)]
        return "<ul><li>" + "</li><li>".join(links) + "</li></ul>" if self.chance(0.7) else " | ".join(links) if self.chance(0.3) else "".join(f"<div>{x}</div>" for x in links)

    def some(self, texts: tuple[str, ...]) -> str:
        tag = self.pick.choice(["p", "span", "div", "p", "h4"])
        return "".join(f"<{tag}>{escape(text)}</{tag}>" for text in self.pick.sample(texts, self.pick.randint(1, 3)))

    def filler(self, role: str) -> str:
        prose = lambda: f"<p>{self.prose(3, 40)}</p>" if self.chance(0.5) else self.prose(3, 40)
        if role == "menu":
            return self.element(role, "nav", self.links())
        if role == "header":
            return self.element(role, "header", f"<{'h1' if self.chance(0.3) else 'div'}>{self.prose(1, 5)}</div>" + (self.filler("menu") if self.chance(0.5) else ""))
        if role == "footer":
            return self.element(role, "footer", self.pick.choice([f"&copy; {self.prose(1, 6)} &middot; {self.prose(2, 12)}", self.some(FOOTERS), self.links(list(FOOTERS[:4])), prose()]))
        if role == "ad":
            return f"<{(tag := self.pick.choice(['div', 'div', 'aside', 'section']))}{self.named(role)}>{prose()}</{tag}>"
        if role == "notice":
            return f"<div{self.named(role)}>{self.some(NOTICES) if self.chance(0.6) else prose()}</div>"
        if role == "side":
            return self.element(role, "aside", self.some(ASIDES) + (self.links() if self.chance(0.7) else prose()))
        if role == "form":
            return f"<form{self.named(role) if self.chance(0.5) else ''}><label>{self.pick.choice(FORMS)}</label><input name=x><button>{self.pick.choice(FORMS)}</button>{prose() if self.chance(0.3) else ''}</form>"
        if role == "share":
            return f"<div{self.named(role)}>{self.links() if self.chance(0.6) else self.some(ASIDES)}</div>"
        said = "".join(
            f"<{tag}{self.named(role) if self.chance(0.3) else ''}><b>{self.prose(1, 2)}</b> {self.pick.choice(REMARKS)}<p>{self.prose(3, 60)}</p></{tag}>"
            for tag in self.pick.choices(["div", "li", "article"], k=self.pick.randint(1, 6))
        )
        return f"<{(tag := self.pick.choice(['div', 'section', 'ol']))}{self.named(role)}>{self.some(REMARKS)}{said}</{tag}>"

    def main(self, text: str) -> str:
        return self.MARK + text

    def article(self) -> str:
        parts = [f"<{(tag := self.pick.choice(['h1', 'h1', 'h2']))}>{self.main(self.prose(2, 16))}</{tag}>"] if self.chance(0.85) else []
        breaks, repeats, text = self.chance(0.15), self.chance(0.1), ""
        for _ in range(int(60 ** self.pick.random())):
            kind = self.pick.random()
            text = text if text and repeats and self.chance(0.8) else self.main(self.prose(1, 150))
            if breaks:
                parts.append(text + "<br><br>")
            elif kind < 0.72:
                parts.append(f"<p>{text}</p>")
            elif kind < 0.82:
                parts.append(f"<p><b>{text}<br><p>{self.main(self.prose(2, 60))}</p>")  # tags left open, as on many pages
            elif kind < 0.88:
                parts.append("<ul>" + "".join(f"<li>{self.main(self.prose(1, 20))}</li>" for _ in range(self.pick.randint(2, 6))) + "</ul>")
            elif kind < 0.93:
                parts.append(f"<h3>{self.main(self.prose(1, 8))}</h3>")
            else:
                parts.append(f"<{(tag := self.pick.choice(['blockquote', 'pre', 'div', 'td']))}>{text}</{tag}>")
        for role in ("ad", "side", "form", "share", "share", "notice"):
            if self.chance(0.1):
                parts.insert(self.pick.randint(1, len(parts)), self.filler(role))
        if self.chance(0.15):
            parts.append(self.filler("remarks"))
        inner = "".join(parts)
        for _ in range(self.pick.randint(0, 2)):
            inner = f"<{(tag := self.pick.choice(['div', 'section', 'div', 'article']))}{self.named('main') if self.chance(0.6) else ''}>{inner}</{tag}>"
        return inner if self.chance(0.1) else self.element("main", "article article main section", inner)

    def page(self) -> str:
        # new words for each page, so that only the words of menus, notices and the like tell a role
        self.vocabulary = ["".join(self.pick.choices(self.syllables, k=self.pick.randint(1, 4))) for _ in self.weights]
        before = [role for role in ("notice", "header", "menu", "menu", "ad", "form", "side") if self.chance(0.45)]
        after = [role for role in ("share", "remarks", "side", "side", "ad", "form", "menu", "notice") if self.chance(0.25)]
        after += ["footer"] if self.chance(0.85) else []
        if self.chance(0.04):
            before = after = []
        parts = [*map(self.filler, before), self.article(), *map(self.filler, after)]
        inner = "".join(parts)
        return f"<html><head><title>x</title></head><body>{f'<div id=page>{inner}</div>' if self.chance(0.3) else inner}</body></html>"


def composed_pages(count: int, seed: int) -> Iterator[tuple[list[tuple[tuple[str, ...], str]], np.ndarray]]:
    """Blocks of composed pages, and which of them belong to the article."""
    composer = _Composer(seed)
    for _ in range(count):
        marked = text_blocks(composer.page())
        yield [(path, text.replace(composer.MARK, "").strip()) for path, text in marked], np.array([composer.MARK in text for _, text in marked], np.float32)


@lru_cache(maxsize=2)
def fit(pages: int = TRAINING_PAGES, seed: int = 1) -> recurrent.Labeller:
    """Train the network on ``pages`` composed pages; the same arguments give the same weights."""
    blocks, labels = zip(*composed_pages(pages, seed))
    return recurrent.fit([block_vectors(page) for page in blocks], list(labels), seed=seed)


def main_texts(pages: list[str], model: recurrent.Labeller) -> list[str]:
    """The main text of each page: its blocks that the network takes for the article, joined by one space."""
    blocks = [text_blocks(page) for page in pages]
    chosen = model.probabilities([block_vectors(page) for page in blocks])
    return [" ".join(text for (_, text), score in zip(page, scores) if score > 0.5) for page, scores in zip(blocks, chosen)]


def extract_text(pages: DataFrame, model: recurrent.Labeller) -> DataFrame:
    """``page_id, url, text, n_chars`` of ``pages`` with ``page_id, url, html``.

    Every page gives one row, repeated ones too; a page without an article, an
    empty one and a null one have an empty text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = main_texts([page or "" for page in part["html"].to_pylist()], model)
                columns = [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(scan, f"page_id {kind}, url string, text string, n_chars long")
