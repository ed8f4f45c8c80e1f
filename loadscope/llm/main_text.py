"""The main text of web pages, by a conditional random field over their blocks."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.page_samples import labelled_pages
from loadscope.session import ship_package

SCHEMA = "page_id long, url string, text string"

_SPACE = re.compile(r"[ \t-\r]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_SILENT = frozenset("head noscript object script select style svg template textarea title".split())
#: Elements that a new element of the same group ends when it was left open.
_CLOSES = {
    **{t: ("p",) for t in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()},
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "option": ("option",),
    "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"),
}
_BARRIERS = frozenset("article aside body div footer form header main nav ol section table ul".split())
#: What class, id and role names say about an element.
_ASIDE = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments consent cookie "
    "cookies disqus footer form header login menu meta nav navbar navigation newsletter notice pagination "
    "popup promo related reply replies share sidebar signup social sponsor sponsored subscribe tags toolbar "
    "widget".split()
)
_MAIN = frozenset("article body content entry main post story text".split())


@dataclass
class Block:
    """Text between two borders of blocks, with the elements around it."""

    text: str
    tags: tuple[str, ...]
    names: frozenset[str]
    linked: int


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0
        self.silent = 0

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
        if text:
            names = frozenset().union(*(n for _, n in self.open))
            self.blocks.append(Block(text, tuple(t for t, _ in self.open), names, self.linked))
        self.parts, self.linked = [], 0

    def pop_to(self, place: int) -> None:
        self.silent -= sum(t in _SILENT for t, _ in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag == "body" and self.silent:  # a head that was left open
            self.pop_to(0)
        if tag not in _INLINE:
            self.flush()
            ends = _CLOSES.get(tag, ())
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self.pop_to(i)
                elif self.open[i][0] in _BARRIERS:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag not in _VOID:
            words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.open.append((tag, frozenset(re.findall(r"[a-z]+", words.lower()))))
            self.silent += tag in _SILENT

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.pop_to(i)
                break
            if tag in _INLINE and self.open[i][0] not in _INLINE:
                break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if any(t == "a" for t, _ in self.open):
                self.linked += len(data)


def leaf_blocks(html: str) -> list[Block]:
    """The pieces of text of a page in order, without scripts, styles and titles."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def block_features(block: Block) -> list[str]:
    """What the model knows of a block: the elements around it and its text."""
    n = block.text.count(" ") + 1
    own = next((t for t in reversed(block.tags) if t not in _INLINE), "none")
    aside, main = block.names & _ASIDE, block.names & _MAIN
    out = [f"in {t}" for t in set(block.tags) if t in _BARRIERS or t in ("li", "figure", "table", "label", "button")]
    out += [
        "any",
        f"own {own}",
        f"words {min(6, int(math.log2(n)))}",
        f"linked {4 * block.linked // max(1, len(block.text))}",
        "sentence" if block.text[-1] in ".!?…\"'”»" else "no sentence",
    ]
    out += ["named aside"] * bool(aside) + ["named main"] * bool(main and not aside)
    return out


@dataclass(frozen=True)
class ContentModel:
    """A linear-chain conditional random field with the labels 0 aside, 1 main."""

    weights: dict[str, tuple[float, float]]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def label(self, blocks: Sequence[Block]) -> list[int]:
        """The likeliest labels of all blocks of a page together (Viterbi)."""
        if not blocks:
            return []
        back, best = [], None
        for block in blocks:
            own = [0.0, 0.0]
            for name in block_features(block):
                w = self.weights.get(name)
                if w:
                    own[0] += w[0]
                    own[1] += w[1]
            if best is None:
                best = own
                continue
            came = [int(best[1] + self.moves[1][y] > best[0] + self.moves[0][y]) for y in (0, 1)]
            best = [best[came[y]] + self.moves[came[y]][y] + own[y] for y in (0, 1)]
            back.append(came)
        out = [int(best[1] > best[0])]
        for came in reversed(back):
            out.append(came[out[-1]])
        return out[::-1]


def fit_content_model(
    pages: Sequence[tuple[Sequence[Block], Sequence[int]]], rounds: int = 12
) -> ContentModel:
    """Train the field on labelled pages by stochastic gradient ascent.

    The gradient of the log-likelihood is what the labels show less what the
    model expects, which the forward-backward recursions give.
    """
    names = sorted({n for blocks, _ in pages for b in blocks for n in block_features(b)})
    place = {n: i for i, n in enumerate(names)}
    data = [
        ([np.array([place[n] for n in block_features(b)]) for b in blocks], np.array(labels))
        for blocks, labels in pages if len(blocks)
    ]
    weights, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
    for k in range(rounds):
        rate = 0.3 / (1 + k)
        for features, labels in data:
            own = np.array([weights[f].sum(axis=0) for f in features])
            n = len(own)
            ahead, behind = own.copy(), np.zeros((n, 2))
            for i in range(1, n):
                ahead[i] += np.logaddexp(ahead[i - 1][0] + moves[0], ahead[i - 1][1] + moves[1])
            for i in range(n - 2, -1, -1):
                after = own[i + 1] + behind[i + 1]
                behind[i] = np.logaddexp(moves[:, 0] + after[0], moves[:, 1] + after[1])
            total = np.logaddexp(*ahead[-1])
            error = np.eye(2)[labels] - np.exp(ahead + behind - total)
            if n > 1:
                pair = ahead[:-1, :, None] + moves + (own[1:] + behind[1:])[:, None, :] - total
                seen = np.zeros((2, 2))
                np.add.at(seen, (labels[:-1], labels[1:]), 1)
                moves += rate * (seen - np.exp(pair).sum(axis=0)) / n
            for f, e in zip(features, error):
                weights[f] += rate * e
        weights *= 1 - 0.01 * rate
    return ContentModel(
        {n: (float(weights[i, 0]), float(weights[i, 1])) for n, i in place.items()},
        tuple(map(tuple, moves.tolist())),
    )


@lru_cache(maxsize=1)
def default_model() -> ContentModel:
    """The model trained on the labelled sample pages of this package."""
    return fit_content_model([_labelled(html) for html in labelled_pages()])


def _labelled(html: str) -> tuple[list[Block], list[int]]:
    """Blocks and labels of a sample page, whose main blocks begin with a mark."""
    blocks = leaf_blocks(html)
    labels = [int(b.text.startswith("★")) for b in blocks]
    return [Block(b.text.lstrip("★"), b.tags, b.names, b.linked) for b in blocks], labels


def main_text(html: str | None, model: ContentModel) -> str:
    blocks = leaf_blocks(html or "")
    return "\n".join(b.text for b, y in zip(blocks, model.label(blocks)) if y)


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    A page is cut into leaf blocks: text between the borders of block
    elements, with character references decoded and runs of white space as
    one space. The field labels the blocks of a page together, and those of
    the main text are joined in page order by line breaks.

    Null and empty pages give an empty text. Broken and cut-off markup is read
    as far as it goes. Rows that repeat an id are read each by itself. Other
    columns are ignored.
    """
    ship_package(pages.sparkSession)
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [main_text(html, model) for html in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                    ["page_id", "url", "text"],
                )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, SCHEMA)
