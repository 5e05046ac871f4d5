"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of text blocks in page order. A bidirectional LSTM reads each
block's tag path and words as hashed vectors and labels every block with the whole page in
view. It is trained here, on pages of the corpus itself: the element names, classes and ids
that authors give to articles, menus, adverts and so on are the labels. In training, names are
swapped for others of their kind, hidden at random, and parts that the pages lack are added,
so that the labeller also learns from the words and the place of a block.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"<(?=[a-zA-Z/!?])")
_QUOTE_OR_END = re.compile("[>\"']")
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
_NAMES = re.compile(r"\b(?:class|id|role|hidden)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content is never shown as text.
_SILENT = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "title", "canvas", "annotation", "annotation-xml"}
# Silent elements that hold no tags: only their own closing tag ends them, whatever stands before it.
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I) for name in ("script", "style", "noscript", "iframe", "textarea", "title")}
# A head counts as void: all it may hold is silent or void too, so the text of a page that leaves out </head> is kept.
_VOID = {"area", "base", "br", "col", "embed", "head", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that run on within a line of text.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    # Formulas.
    "math", "maction", "menclose", "merror", "mfrac", "mi", "mn", "mo", "mover", "mpadded", "mphantom", "mroot", "mrow", "ms", "mspace", "msqrt",
    "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "semantics",
}
# An opening tag of the first kind ends an open element of the second.
_CLOSES = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}

# Names that authors give to the parts of a page.
MAIN = ("article", "main", "content", "post", "entry", "story", "body-text", "article-body", "post-content", "entry-content", "text")
ASIDE = {
    "menu": ("nav", "menu", "navigation", "navbar", "breadcrumb", "breadcrumbs", "toc"),
    "header": ("header", "masthead", "banner", "site-header", "topbar", "logo"),
    "footer": ("footer", "site-footer", "copyright", "bottom", "colophon"),
    "sidebar": ("aside", "sidebar", "widget", "related", "recommended", "popular"),
    "notice": ("notice", "cookie", "cookies", "consent", "alert", "popup", "modal", "gdpr", "newsletter", "subscribe"),
    "advert": ("ad", "ads", "advert", "advertisement", "promo", "sponsor", "sponsored"),
    "form": ("form", "login", "search", "signup", "button"),
    "comments": ("comments", "comment", "replies", "reply", "disqus", "discussion", "responses"),
}
_KIND = {name: kind for kind, names in ASIDE.items() for name in names} | {name: "main" for name in MAIN}

_PATH, _WORDS, _HIDDEN = 384, 64, 20
_INPUT = _PATH + _WORDS + 4
_MOST_BATCHED = 1 << 14


def _names(element: str, given: list[str]) -> tuple[str, ...]:
    """An element's name and the names its author gave it.

    ``cookie-notice`` is also a ``notice``, but other parts of compound names say little. On elements
    that hold a whole page or article, a name rarely means that all inside is something else.
    """
    if element in ("html", "body"):
        return (element,)
    if element in ("article", "main"):
        return (element, *(name for name in given if _KIND.get(name, "main") in ("main", "comments")))
    heads = (re.split("[-_]", name)[-1] for name in given if name not in _KIND)
    return (element, *given, *(name for name in heads if name not in given and _KIND.get(name, "main") != "main"))


def _pieces(html: str) -> Iterator[tuple[str, int]]:
    """Texts and tags in turn, with the place after each; a place sent back is where to go on.

    The time is proportional to the length, whatever is left unclosed: a quote that never ends is
    taken as an ordinary character, and a tag that never ends takes the rest.
    """
    last = {quote: html.rfind(quote) for quote in "\"'"}
    place = 0
    while place < len(html):
        start = _MARKUP.search(html, place)
        if start is None or start.start() > place:
            end = start.start() if start else len(html)
        elif html.startswith("<!--", place):
            end = html.find("-->", place + 4) + 3
            end = end if end > 2 else len(html)
        else:
            end = place + 1
            while (found := _QUOTE_OR_END.search(html, end)) and found[0] != ">":
                end = html.find(found[0], found.end()) + 1 if found.start() < last[found[0]] else found.end()
            if found is None:
                return
            end = found.end()
        sent = yield html[place:end], end
        place = end if sent is None else sent


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The page's text blocks in order, each with the names of the elements around it."""
    found: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    silent, depth = "", 0
    unclosed: set[str] = set()

    def flush() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words:
                found.append((tuple(n for _, names in stack for n in names), words))

    html, jump = html or "", None
    pieces = _pieces(html)
    while True:
        try:
            piece, place = pieces.send(jump)
        except StopIteration:
            break
        jump = None
        tag = _TAG.match(piece)
        name = tag[2].lower() if tag else ""
        opens = tag is not None and not tag[1] and not piece.endswith("/>")
        if opens and name in _RAW_END:
            closing = None if name in unclosed else _RAW_END[name].search(html, place)
            if closing is None:
                unclosed.add(name)
            if closing or not silent:
                jump = closing.end() if closing else len(html)
            continue
        if silent:
            if name == silent:
                depth += 1 if opens else -1 if tag[1] else 0
                silent = silent if depth else ""
            continue
        if tag is None:
            if not _MARKUP.match(piece):
                text.append(piece)
            continue
        if name in _INLINE:
            if name == "br":
                text.append(" ")
            continue
        if name in _SILENT:
            # What isn't shown doesn't end a line of text.
            silent, depth = (name, 1) if opens else ("", 0)
            continue
        flush()
        if tag[1]:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == name:
                    del stack[at:]
                    break
        elif name not in _VOID:
            if stack and (stack[-1][0] == "p" or stack[-1][0] in _CLOSES.get(name, ())):
                stack.pop()
            given = " ".join("".join(x) for x in _NAMES.findall(piece)).lower().split() if "=" in piece else []
            stack.append((name, _names(name, given)))
    flush()
    return found


def _bucket(name: str, size: int) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % size


_BUCKET_OF: dict[tuple[str, ...], np.ndarray] = {}


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    if (vector := _BUCKET_OF.get(path)) is None:
        vector = np.zeros(_PATH, np.float32)
        for name in path:
            vector[_bucket(name, _PATH)] = 1
        if len(_BUCKET_OF) > 20_000:
            _BUCKET_OF.clear()
        _BUCKET_OF[path] = vector
    return vector


def vectors(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """One row per block: tag path, words, length and place."""
    x = np.zeros((len(page), _INPUT), np.float32)
    for i, (path, text) in enumerate(page):
        x[i, :_PATH] = _path_vector(path)
        words = text.lower().encode("utf-8", "replace").split()
        marks = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % _WORDS
        x[i, _PATH : _PATH + _WORDS] = np.bincount(marks, minlength=_WORDS) / len(words)
        x[i, -4:] = np.log1p(len(words)) / 5, text[-1] in ".!?", i / len(page), 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """An LSTM over x (steps, pages, inputs); the states and what the gradient needs."""
    h, c = np.zeros((2, x.shape[1], _HIDDEN), np.float32)
    steps, states, inner = x @ w, np.empty((*x.shape[:2], _HIDDEN), np.float32), []
    for t in range(len(x)):
        z = steps[t] + h @ u
        gates, g = _sigmoid(z[:, : 3 * _HIDDEN]), np.tanh(z[:, 3 * _HIDDEN :])
        i, f, o = np.split(gates, 3, 1)
        before, c = c, f * c + i * g
        inner.append((h, before, i, f, o, g, s := np.tanh(c)))
        states[t] = h = o * s
    return states, inner


def _back(x: np.ndarray, u: np.ndarray, inner: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of w and u for the gradient of each state."""
    dz, du = np.empty((*x.shape[:2], 4 * _HIDDEN), np.float32), np.zeros_like(u)
    dh, dc = np.zeros((2, x.shape[1], _HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, before, i, f, o, g, s = inner[t]
        dh = dh + error[t]
        dc = dc + dh * o * (1 - s * s)
        dz[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * s * o * (1 - o), dc * i * (1 - g * g)], 1)
        du += h.T @ dz[t]
        dh, dc = dz[t] @ u.T, dc * f
    return np.tensordot(x, dz, ((0, 1), (0, 1))), du


@dataclass
class BlockLabeller:
    """Weights of the forward and the backward network and of the output."""

    w: np.ndarray
    u: np.ndarray
    out: np.ndarray

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The probability that each block is main text."""
        found: list[np.ndarray] = [np.empty(0, np.float32)] * len(pages)
        order = [int(i) for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        while order:
            longest = len(pages[order[-1]])
            own = order[-max(1, _MOST_BATCHED // longest) :]
            del order[-len(own) :]
            x, mirrored, lengths = _padded([pages[i] for i in own])
            ahead, _ = _run(x, self.w[0], self.u[0])
            behind, _ = _run(mirrored, self.w[1], self.u[1])
            for k, (i, n) in enumerate(zip(own, lengths)):
                states = np.concatenate([ahead[:n, k], behind[:n, k][::-1], np.ones((n, 1), np.float32)], 1)
                found[i] = _sigmoid(states @ self.out)
        return found


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pages side by side, first forward, then each from its last block to its first."""
    lengths = [len(p) for p in pages]
    x = np.zeros((2, max(lengths), len(pages), _INPUT), np.float32)
    for k, page in enumerate(pages):
        x[0, : len(page), k], x[1, : len(page), k] = page, page[::-1]
    return x[0], x[1], lengths


def _label(path: tuple[str, ...]) -> float | None:
    """What a block's names say: 1 main text, 0 another part, None nothing. Other parts win."""
    kinds = {_KIND.get(name) for name in path} - {None}
    return None if not kinds else float(kinds == {"main"})


def _varied(page: list, other: list, random: np.random.Generator) -> tuple[list, np.ndarray]:
    """A page with other names for its parts, and with parts from another page; labels as before."""
    pick = lambda names: str(random.choice(names))
    swaps: dict[str, str] = {}
    rows = []
    hide, plain = random.random() < 0.3, random.random() < 0.4

    def renamed(path: tuple[str, ...]) -> tuple[str, ...]:
        for name in path:
            if name not in swaps:
                kind = _KIND.get(name)
                swaps[name] = name if kind is None or plain else pick(MAIN if kind == "main" else ASIDE[kind])
        return tuple(n for x in path if not (hide and x in _KIND and random.random() < 0.5) for n in ("div", swaps[x]))

    for path, text in page:
        if (label := _label(path)) is not None:
            rows.append((path if plain else renamed(path), text, label))
    texts = [text for _, text in other]
    for kind in random.choice(list(ASIDE), int(random.integers(0, 4))):
        name, tag = pick(ASIDE[kind]), pick(("div", "section", "p", "li"))
        inside = kind in ("advert", "comments", "notice", "sidebar", "form") and random.random() < 0.3
        added = [
            (("html", "body", *(("article",) if inside else ()), "div", name, tag), pick(texts) if kind == "comments" else " ".join(pick(texts).split()[:12]), 0.0)
            for _ in range(int(random.integers(1, 5)))
        ]
        at = 0 if kind in ("header", "menu") else int(random.integers(0, len(rows) + 1)) if inside else len(rows)
        rows[at:at] = added
    # Names that were never seen before must not count for or against a block. Half of the pages get some.
    strange: dict[tuple[str, ...], tuple[str, ...]] = {}
    odd = int(random.random() < 0.5)
    for path, *_ in rows:
        if path not in strange:
            strange[path] = (*path, *(f"x{n}" for n in random.integers(0, 1 << 20, int(random.integers(0, 4)) * odd)))
    return [(strange[path], text) for path, text, _ in rows], np.array([label for *_, label in rows], np.float32)


def train(pages: DataFrame, most: int = 400, steps: int = 500, longest: int = 200_000, window: int = 80) -> BlockLabeller:
    """Fit on a bounded sample: about ``most`` pages of up to ``longest`` characters, picked by a hash of their html.

    Each step reads up to ``window`` neighbouring blocks of a page, from a random place. One task does it, as
    its arrays are small: there numpy keeps to one thread, where on the driver idle threads would keep all cores busy.
    """
    sized = pages.select(F.col("html").cast("string")).where(F.length("html").between(1, longest))
    share = min(1.0, most / max(1, sized.count()))
    sample = sized.where(F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < share * (1 << 20)).distinct()

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = fit([html for batch in batches for html in batch["html"]], steps, window)
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    found = sample.coalesce(1).mapInPandas(fitted, "model binary").collect()
    return pickle.loads(found[0].model) if found else fit([], steps, window)


def fit(htmls: list[str], steps: int, window: int) -> BlockLabeller:
    """Fit on these pages, in whatever order they come."""
    found = [page for html in sorted(htmls) if (page := blocks(html))]
    random = np.random.default_rng(3)
    w = random.normal(0, 0.15, (2, _INPUT, 4 * _HIDDEN)).astype(np.float32)
    u = random.normal(0, 0.2, (2, _HIDDEN, 4 * _HIDDEN)).astype(np.float32)
    out = random.normal(0, 0.2, 2 * _HIDDEN + 1).astype(np.float32)
    weights = [w[0], w[1], u[0], u[1], out]
    first, second = [np.zeros_like(p) for p in weights], [np.zeros_like(p) for p in weights]
    found = found or [[(("html", "body", "article", "p"), "text")]]
    for step in range(1, steps + 1):
        drawn = [_varied(found[a], found[b], random) for a, b in random.integers(0, len(found), (24, 2))]
        cuts = [int(random.integers(0, max(1, len(page) - window + 1))) for page, _ in drawn]
        drawn = [(vectors(page)[at : at + window], labels[at : at + window]) for at, (page, labels) in zip(cuts, drawn) if page]
        if not drawn:
            continue
        x, mirrored, lengths = _padded([page for page, _ in drawn])
        (ahead, kept), (behind, kept_back) = _run(x, w[0], u[0]), _run(mirrored, w[1], u[1])
        errors, gradient, n = np.zeros((2, *ahead.shape), np.float32), np.zeros_like(out), sum(lengths)
        for k, (_, labels) in enumerate(drawn):
            m = lengths[k]
            states = np.concatenate([ahead[:m, k], behind[:m, k][::-1], np.ones((m, 1), np.float32)], 1)
            error = (_sigmoid(states @ out) - labels) / n
            gradient += error @ states
            back = np.outer(error, out[:-1])
            errors[0, :m, k], errors[1, :m, k] = back[:, :_HIDDEN], back[::-1, _HIDDEN:]
        (dw0, du0), (dw1, du1) = _back(x, u[0], kept, errors[0]), _back(mirrored, u[1], kept_back, errors[1])
        for p, g, a, b in zip(weights, (dw0, dw1, du0, du1, gradient), first, second):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            p -= 0.01 * (1 - 0.8 * step / steps) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return BlockLabeller(w, u, out)


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html`` (a column of this name is replaced).

    Blocks are joined by a line break in page order, with character references decoded and
    white space inside a block as one space. A page without main text, or a null one, gives "".
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)  # a few thousand weights

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            done = []
            for start in range(0, len(batch), 512):
                found = [blocks(html) for html in batch.iloc[start : start + 512]]
                for page, p in zip(found, shared.value.predict([vectors(page) for page in found])):
                    done.append("\n".join(text for (_, text), main in zip(page, p) if main >= 0.5))
            yield pd.Series(done, dtype="object")

    return pages.withColumn("text", F.pandas_udf(texts, "string")(F.col("html").cast("string")))
