"""Extract the main text of web pages with a recurrent block labeller.

A page becomes a sequence of blocks: runs of text between block-level tags.
Each block is described by the tags, classes and ids above it and by its words,
which are hashed.  Names that the labeller has not learned all look alike to it, so
the choice of an unfamiliar class name changes nothing.  An LSTM that reads the
sequence in both directions says for each block whether it belongs to the article.

The labeller learns from page layouts that :func:`layout` puts together from
conventional names of page regions, so it needs no labelled pages.
"""

from __future__ import annotations

import functools
import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curvelab.llm.blocks import byte_column, without

WORD_SLOTS, HIDDEN = 24, 16
_FACTS = 3
#: Blocks that are labelled together; a longer page is labelled alone.
BLOCKS_AT_ONCE = 1 << 15

_TAG = re.compile(
    r"<!--(?:.*?-->|.*+)|<[!?][^>]*+>?"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<(?P<close2>/?)(?P<name2>[a-zA-Z][^\s/>]*+)(?P<rest2>[^>]*+)>?",
    re.S,
)
_NAMED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
#: Elements whose content is never text of the page.
_UNSEEN = {"script", "style", "template", "noscript", "title", "textarea", "iframe", "select", "object"}
#: Of these, the ones that a block-level tag ends if they are not closed before.
_ENDED_BY_BLOCKS = {"select", "object", "template", "noscript"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "annotation", "annotation-xml", "math", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow",
    "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "none", "semantics",
}
#: A new one of these ends an open one, as browsers do.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
#: Drawings and formula sources; if one is not closed, a block-level tag ends it,
#: but not inside the parts of a closed drawing that may hold such tags.
_FOREIGN = {"svg": {"svg"}, "annotation": {"annotation", "math"}, "annotation-xml": {"annotation-xml", "math"}}
_HOLDS_BLOCKS = {"foreignobject", "desc", "title"}
_FOREIGN_TAG = re.compile(rf"<(/?)({'|'.join(sorted(_ENDS_P | _HOLDS_BLOCKS | set(_FOREIGN) | {'math', 'body', 'li', 'dt', 'dd', 'td', 'th'}, reverse=True))})(?=[\s/>])", re.I)


_BLOCK_TAG = re.compile(rf"</?({'|'.join(sorted(_ENDS_P - {'hr'}, reverse=True))})(?=[\s/>])", re.I)


def _foreign_end(page: str, at: int, name: str) -> int:
    """Where the text goes on after a drawing or formula source that begins at ``at``."""
    closed = name == "svg" and max(page.rfind("</svg"), page.rfind("</SVG")) > at
    held = False
    for tag in _FOREIGN_TAG.finditer(page, at):
        closes, other = bool(tag[1]), tag[2].lower()
        if closes and other in _FOREIGN[name]:
            return page.find(">", tag.end()) + 1 or len(page)
        if other in _HOLDS_BLOCKS:
            held = closed and not closes
        elif not held and other not in _FOREIGN and other != "math":
            return tag.start()
    return len(page)


def _unseen_end(page: str, at: int, name: str) -> int:
    """Where the text goes on after an element without text that begins at ``at``."""
    end = re.compile(rf"</{name}\s*[^>]*>", re.I).search(page, at)
    if name in _ENDED_BY_BLOCKS:
        again = re.compile(rf"<{name}(?=[\s/>])", re.I).search(page, at)
        # A list of choices holds no blocks; the others may, if they are closed.
        if not end or name == "select" or (again and again.start() < end.start() and name != "object"):
            tag = _BLOCK_TAG.search(page, at)
            stops = [m.start() for m in (tag, again if name == "select" else None) if m]
            if stops and (not end or min(stops) < end.start()):
                return min(stops)
    return end.end() if end else len(page)


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """(names above the block, text, share of linked text) of each block."""
    blocks, open_, at, parts, linked = [], [], 0, [], 0
    names: list[str] = []

    def flush() -> None:
        nonlocal parts, linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            path = [n for element in open_ if element[0] not in _INLINE for n in element[1]]
            blocks.append((tuple(path), text, min(1.0, linked / max(1, sum(map(len, parts))))))
        parts, linked = [], 0

    def words(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(e[0] == "a" for e in open_):
            linked += len(text)

    while at < len(page):
        mark = page.find("<", at)
        if mark < 0:
            words(page[at:])
            break
        if mark > at:
            words(page[at:mark])
        tag = _TAG.match(page, mark)
        if not tag:
            words("<")
            at = mark + 1
            continue
        at = tag.end()
        name = (tag["name"] or tag["name2"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            flush()
        elif name == "br":
            parts.append(" ")
        if tag["close"] or tag["close2"]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
                if name in _INLINE and open_[k][0] not in _INLINE:
                    break
            continue
        rest = tag["rest"] or tag["rest2"] or ""
        if name in _FOREIGN and not rest.endswith("/"):
            at = _foreign_end(page, at, name)
            continue
        if name in _UNSEEN and not rest.endswith("/"):
            at = _unseen_end(page, at, name)
            continue
        if name in _VOID:
            continue
        ends = _CLOSES.get(name, set()) | ({"p"} if name in _ENDS_P else set())
        for k in range(len(open_) - 1, -1, -1):
            if open_[k][0] in ends:
                del open_[k:]
                break
            if open_[k][0] not in _INLINE:
                break
        names = [name]
        for kind, value in _NAMED.findall(rest):
            names += [f".{w}" for w in _WORD.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())]
        open_.append((name, names))
    flush()
    return blocks


#: Names of containers around an article, and of what surrounds or interrupts it.
ARTICLE = (
    "article", "main", "div .content", "div .article .body", "div .post .content", "div .entry .content", "div .story .text", "section .post",
    "div .main .content", "div .page .content", "section .article", "div .text", "div .body", "div .markdown", "div .blog .post", "div .news .detail",
)
AROUND = (
    "nav", "nav .menu", "header", "header .site .header", "footer", "footer .site .footer", "aside", "aside .sidebar", "div .nav", "div .navigation", "div .menu",
    "div .sidebar", "div .side .bar", "div .widget", "div .ad", "div .ads", "div .advert", "div .advertisement", "div .banner", "div .sponsored", "div .sponsor", "div .promo",
    "div .promotion", "div .cookie", "div .cookie .notice", "div .consent", "div .notice", "div .alert", "div .gdpr", "div .popup", "div .modal", "form", "form .search", "form .newsletter",
    "div .subscribe", "div .signup", "div .login", "div .comments", "section .comments", "ul .comment .list", "div .comment", "ol .comments", "div .disqus", "div .respond", "div .replies",
    "div .related", "div .recommended", "div .more", "div .share", "div .social", "div .breadcrumb", "div .breadcrumbs", "div .pagination", "div .tags", "div .footer", "div .header", "div .copyright",
    "div .legal", "div .disclaimer", "div .toolbar", "div .top .bar", "div .author .bio", "div .popular", "div .trending", "div .adsbygoogle", "div .outbrain", "div .reader .comments", "section .feedback",
)
_FRAMES = ("", "div .wrapper", "div .container", "div .page", "div .site", "div .row", "div .layout", "div")


#: Elements inside a page region, as training layouts use them.
_INNER_ARTICLE = (
    ("p",), ("p",), ("p",), ("p",), ("p",), ("h2",), ("h3",), ("ul", "li"), ("ol", "li"), ("blockquote", "p"), ("table", "tr", "td"), ("pre",), ("div",), ("section", "p"),
    ("figure", "figcaption"), (),
)
_INNER_AROUND = (("ul", "li"), ("p",), (), ("div",), ("h3",), ("span",), ("div", "p"), ("ul", "li"))
#: Stands for every name that no training layout holds.
_UNKNOWN = ".?"
_KNOWN = {name: slot for slot, name in enumerate(sorted(
    {n for place in (*ARTICLE, *AROUND, *_FRAMES) for n in place.split()} | {n for inner in (*_INNER_ARTICLE, *_INNER_AROUND) for n in inner}
    | {"html", "body", "h1", "in header", "in h1", "in h2", _UNKNOWN}
))}
PATH_SLOTS = len(_KNOWN)


@functools.lru_cache(1 << 16)
def _path_slots(path: tuple[str, ...]) -> tuple[int, ...]:
    """Slots of the names above a block; a block inside an article has its own
    for header and headings, which mean something else there."""
    inside, slots = "", set()
    for name in path:
        slots.add(_KNOWN.get(f"{inside}{name}" if name in ("header", "h1", "h2") else name, _KNOWN[_UNKNOWN]))
        if name in ("article", "main"):
            inside = "in "
    return tuple(slots)


def block_vectors(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    x = np.zeros((len(blocks), PATH_SLOTS + WORD_SLOTS + _FACTS), np.float32)
    for row, (path, text, linked) in zip(x, blocks):
        row[list(_path_slots(path))] = 1
        words = text.lower().split()
        for w in words:
            row[PATH_SLOTS + zlib.crc32(w.encode("utf-8", "replace")) % WORD_SLOTS] += 1 / len(words)
        row[-_FACTS:] = min(1.0, np.log1p(len(words)) / 6), linked, text[-1] in ".!?:;\"'”…"
    return x


def _padded(pages: list[list], labels: list[list[int]] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, mask and labels of pages, as long as the longest."""
    x = np.zeros((len(pages), max(map(len, pages)), PATH_SLOTS + WORD_SLOTS + _FACTS), np.float32)
    mask, y = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
    for row, blocks in enumerate(pages):
        x[row, : len(blocks)], mask[row, : len(blocks)] = block_vectors(blocks), 1
        if labels:
            y[row, : len(blocks)] = labels[row]
    return x, mask, y


class BlockLabeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 0):
        rng, n = np.random.default_rng(seed), PATH_SLOTS + WORD_SLOTS + _FACTS
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {"x0": draw(n, 4 * HIDDEN), "x1": draw(n, 4 * HIDDEN), "h0": draw(HIDDEN, 4 * HIDDEN), "h1": draw(HIDDEN, 4 * HIDDEN)}
        self.weights |= {"b0": np.zeros(4 * HIDDEN, np.float32), "b1": np.zeros(4 * HIDDEN, np.float32), "out": draw(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def _gates(self, x: np.ndarray, side: int) -> np.ndarray:
        """What blocks add to the gates of one direction; x ends in features."""
        return x @ self.weights[f"x{side}"] + self.weights[f"b{side}"]

    def _read(self, gates: np.ndarray, mask: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """Hidden states of one direction; ``gates`` is (page, block, gate)."""
        w, steps = self.weights, range(gates.shape[1])
        h = c = np.zeros((len(gates), HIDDEN), np.float32)
        out = np.zeros((*gates.shape[:2], HIDDEN), np.float32)
        for t in reversed(steps) if side else steps:
            z = gates[:, t] + h @ w[f"h{side}"]
            i, f, o = (1 / (1 + np.exp(-z[:, k * HIDDEN : (k + 1) * HIDDEN])) for k in range(3))
            g = np.tanh(z[:, 3 * HIDDEN :])
            m = mask[:, t, None]
            before = h, c
            c = m * (f * c + i * g)
            h = m * o * np.tanh(c)
            out[:, t] = h
            if keep is not None:
                keep.append((t, i, f, o, g, c, m, *before))
        return out

    def _score(self, gates: list[np.ndarray], mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(gates[side], mask, side) for side in (0, 1)], axis=2)
        return (both @ self.weights["out"])[..., 0] + self.weights["bias"]

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return self._score([self._gates(x, side) for side in (0, 1)], mask)

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by back-propagation."""
        w, kept = self.weights, ([], [])
        both = np.concatenate([self._read(self._gates(x, s), mask, s, kept[s]) for s in (0, 1)], axis=2)
        p = 1 / (1 + np.exp(-((both @ w["out"])[..., 0] + w["bias"])))
        error = ((p - y) * mask / mask.sum())[..., None].astype(np.float32)
        out = {"out": np.einsum("pbh,pbo->ho", both, error), "bias": error.sum((0, 1))}
        back = error @ w["out"].T
        for side in (0, 1):
            dz_all = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            recurrent = np.zeros_like(w[f"h{side}"])
            for t, i, f, o, g, c, m, h_before, c_before in reversed(kept[side]):
                dh = (dh + back[:, t, side * HIDDEN : (side + 1) * HIDDEN]) * m
                tc = np.tanh(c)
                dc = (dc + dh * o * (1 - tc**2)) * m
                dz = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                recurrent += h_before.T @ dz
                dz_all[:, t], dh, dc = dz, dz @ w[f"h{side}"].T, dc * f
            out |= {f"h{side}": recurrent, f"x{side}": x.reshape(-1, x.shape[2]).T @ dz_all.reshape(-1, 4 * HIDDEN), f"b{side}": dz_all.sum((0, 1))}
        return out

    def keep(self, pages: list[list]) -> list[np.ndarray]:
        """For each page, which of its blocks are article text."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        while order:
            some = [order.pop(0)]
            while order and (len(some) + 1) * (longest := len(pages[order[0]])) <= BLOCKS_AT_ONCE and longest <= 1.3 * len(pages[some[0]]) + 8:
                some.append(order.pop(0))
            longest = len(pages[some[-1]])
            gates = [np.zeros((len(some), longest, 4 * HIDDEN), np.float32) for _ in (0, 1)]
            mask = np.zeros((len(some), longest), np.float32)
            for row, k in enumerate(some):
                mask[row, : len(pages[k])] = 1
                # Vectors are wide, so those of a long page are not held at once.
                for a in range(0, len(pages[k]), 4096):
                    x = block_vectors(pages[k][a : a + 4096])
                    for side in (0, 1):
                        gates[side][row, a : a + len(x)] = self._gates(x, side)
            logits = self._score(gates, mask)
            for row, k in enumerate(some):
                result[k] = logits[row, : len(pages[k])] > 0
        return result


def layout(rng: np.random.Generator) -> tuple[list[tuple[tuple[str, ...], str, float]], list[int]]:
    """Blocks of a page made up for training, and 1 for those of its article.

    Many containers have a name that is not known, and what surrounds such an
    article then only shows in the text, the links and the other blocks.
    """
    blocks, labels = [], []
    pick = lambda names, unknown=0.0: ("div", _UNKNOWN) if rng.random() < unknown else tuple(str(rng.choice(names)).split())
    frame = ("html", "body", *pick(_FRAMES, 0.2))

    def add(path: tuple[str, ...], label: int, longest: int, linked: float) -> None:
        ends = np.cumsum(rng.integers(1, 9, rng.integers(1, longest))).tolist()
        letters = rng.integers(97, 123, ends[-1], np.uint8).tobytes().decode()
        words = [letters[a:b] for a, b in zip([0, *ends], ends)]
        blocks.append((path, " ".join(words) + str(rng.choice([".", ".", ".", "", "?"] if longest > 20 else ["", "", "."])), linked))
        labels.append(label)

    def around(path: tuple[str, ...]) -> None:
        own = (*path, *pick(AROUND, 0.1))
        if own[-1] == _UNKNOWN:
            # Only lists of links can be told from an article without a name.
            for _ in range(rng.integers(2, 8)):
                add((*own, "ul", "li"), 0, 6, 1.0)
            return
        for _ in range(rng.integers(1, 8)):
            inner = _INNER_AROUND[rng.integers(len(_INNER_AROUND))]
            add((*own, *inner), 0, int(rng.choice([6, 12, 60, 120])), float(rng.choice([0, 0, 1])))

    for _ in range(rng.integers(0, 4)):
        around(frame)
    article = frame + pick(ARTICLE, 0.35) + (pick(ARTICLE, 0.35) if rng.random() < 0.3 else ())
    if rng.random() < 0.1:
        article = frame
    heading = (article if rng.random() < 0.8 else (*article, "header"))
    if rng.random() < 0.9:
        add((*heading, "h1"), 1, 14, 0.0)
    for _ in range(rng.integers(1, 14)):
        if rng.random() < 0.12:
            around(article)
        inner = _INNER_ARTICLE[rng.integers(len(_INNER_ARTICLE))]
        inner = (*inner, _UNKNOWN) if rng.random() < 0.1 else inner
        add((*article, *inner), 1, int(rng.choice([4, 14, 60, 200])), float(rng.choice([0, 0, 0, 0.2, 1])))
    for _ in range(rng.integers(0, 5)):
        around(frame if rng.random() < 0.8 else article)
    return blocks, labels


@functools.cache
def trained_labeller(pages: int = 1280, epochs: int = 5, batch: int = 32, rate: float = 0.01, seed: int = 0) -> BlockLabeller:
    """Train on made-up layouts; always gives the same labeller."""
    rng, model = np.random.default_rng(seed), BlockLabeller(seed)
    made = sorted((layout(rng) for _ in range(pages)), key=lambda p: len(p[0]))
    batches = [_padded([b for b, _ in made[a : a + batch]], [y for _, y in made[a : a + batch]]) for a in range(0, pages, batch)]
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second, step = {k: np.zeros_like(v) for k, v in model.weights.items()}, 0
    for _ in range(epochs):
        for k in rng.permutation(len(batches)):
            x, mask, y = batches[k]
            step += 1
            for k, g in model.gradients(x, mask, y).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return model


def main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The rows of ``pages`` with ``text`` in place of ``html_col``.

    ``text`` holds the blocks of the article in page order, one a line, with
    character references decoded and white space inside a block turned into
    one space.  It is empty for a page without article text, as for NULL.
    """
    pages = without(pages, "text")
    kept = [c for c in pages.columns if c != html_col]
    kinds, model = dict(pages.dtypes), trained_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 256):
                data, ends = byte_column(batch[html_col].slice(at, 256))
                found = [page_blocks(data[a:b].tobytes().decode("utf-8", "replace")) for a, b in zip(ends, ends[1:])]
                texts += ["\n".join(b[1] for b, k in zip(blocks, keep) if k) for blocks, keep in zip(found, model.keep(found))]
            yield pa.record_batch([*[batch[c] for c in kept], pa.array(texts, pa.string())], names=[*kept, "text"])

    return pages.mapInArrow(run, ", ".join([*[f"`{c}` {kinds[c]}" for c in kept], "text string"]))
