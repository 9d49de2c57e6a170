"""Extracting the main text of web pages with a tree-structured graphical model.

Every block element of a page is a variable that is either main text or not.  What
the element looks like gives its own evidence, and parent and child tend to agree.
Sum-product message passing, from the leaves to the root and back, gives each
element's exact marginal probability, and the text of elements above one half is
kept.  Both kinds of potential are learnt from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag with its name and attributes.
TAG = re.compile(r"<!--.*?(?:--!?>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)(?:>|$)", re.S)
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LABEL = re.compile(r'data-label="([01])"')

#: Elements whose content is no markup and never text of the page.
RAW = set("script style title textarea".split())
#: Other elements whose content is not shown.
HIDDEN = set("template noscript iframe object svg select canvas audio video annotation annotation-xml".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr "
    "munder munderover semantics".split()
) | HIDDEN
#: An open element of the value's set ends when one of the key begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an implied end does not reach past.
SCOPES = set("ul ol dl table html body article section div main".split())

MAIN, ASIDE = set("article main".split()), set("nav header footer aside form menu dialog button fieldset address".split())
#: Words in a class, id or role that site furniture goes by.
FURNITURE = set(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus "
    "footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
FEATURES = 10


class Node:
    """A block element: its parent's place in the page, evidence, and pieces of text."""

    __slots__ = ("tag", "parent", "marks", "size", "linked", "label")

    def __init__(self, tag: str, parent: int, marks: str, label: int | None):
        self.tag, self.parent, self.marks, self.label = tag, parent, marks, label
        self.size = self.linked = 0


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its runs of text in page order with their element."""
    nodes, runs = [Node("html", -1, "", None)], []
    stack: list[tuple[str, int]] = [("html", 0)]
    links = hidden = at = 0
    opened, inside_hidden, last_end = Counter(), Counter(), {}
    buffer: list[str] = []

    def closes(tag: str, at: int) -> bool:
        """Whether the page has an end tag of this name from here on."""
        if tag not in last_end:
            last_end[tag] = max((m.start() for m in re.finditer(rf"</{re.escape(tag)}(?=[\s/>]|$)", html, re.I)), default=-1)
        return last_end[tag] >= at

    def flush() -> None:
        text = " ".join(unescape("".join(buffer)).split())
        buffer.clear()
        if text:
            runs.append((stack[-1][1], text))

    def close(depth: int) -> None:
        nonlocal links, hidden
        if any(tag not in INLINE for tag, _ in stack[depth:]):
            flush()
        gone = Counter(tag for tag, _ in stack[depth:])
        links -= gone["a"]
        hidden -= sum(n for tag, n in gone.items() if tag in HIDDEN)
        opened.subtract(gone)
        del stack[depth:]

    while at < len(html):
        found = TAG.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text and not hidden:
            buffer.append(text)
            node, size = nodes[stack[-1][1]], len(text.strip())
            node.size += size
            node.linked += size if links else 0
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag == "head":  # its tags may be missing, and what it may hold is hidden or void anyway
            continue
        if found[1]:
            if hidden and inside_hidden[tag] > 0:
                inside_hidden[tag] -= 1
                continue
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            elif tag not in INLINE:
                flush()
            continue
        if tag in RAW:
            buffer.append(" ")
            if closes(tag, at):
                at = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|$)[^>]*>?", re.I).search(html, at).end()
            elif tag in ("script", "style"):
                at = len(html)
            continue
        if tag in HIDDEN:
            buffer.append(" ")
            if found[3].endswith("/") and tag == "svg" or not closes(tag, at):
                continue  # hides nothing
            if not hidden:
                inside_hidden.clear()
            hidden += 1
        elif hidden:
            inside_hidden[tag] += tag not in VOID
            continue
        if tag not in INLINE:
            flush()
            ended = ENDS.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, 0, -1) if any(opened[x] > 0 for x in ended) else ():
                if stack[i][0] in ended:
                    close(i)
                    break
                if stack[i][0] in SCOPES:
                    break
        elif tag in ("br", "img"):
            buffer.append(" ")
        if tag in VOID or tag == "math" and found[3].endswith("/"):
            continue
        opened[tag] += 1
        if tag in INLINE:
            links += tag == "a"
            stack.append((tag, stack[-1][1]))
        else:
            mark = LABEL.search(found[3]) if "data-label" in found[3] else None
            parent = stack[-1][1]
            marks = " ".join("".join(m) for m in MARK.findall(found[3])) if found[3] else ""
            nodes.append(Node(tag, parent, marks, int(mark[1]) if mark else nodes[parent].label))
            stack.append((tag, len(nodes) - 1))
    flush()
    return nodes, runs


def features(nodes: list[Node]) -> np.ndarray:
    """Yes-or-no evidence for every element.

    What stands in a menu or a comment list is marked by it, up to an article inside.
    """
    out = np.zeros((len(nodes), FEATURES))
    for i, node in enumerate(nodes):
        around = out[node.parent] if i and node.tag not in MAIN else out[0]
        words = set(re.split(r"[^a-z]+", node.marks.lower())) if node.marks else ()
        out[i] = (
            1,
            node.tag in MAIN,
            around[2] or node.tag in ASIDE and not (node.tag == "header" and nodes[node.parent].tag in MAIN),
            around[3] or bool(FURNITURE.intersection(words)),
            node.tag in ("p", "blockquote", "pre"),
            node.tag[:1] == "h" and node.tag[1:].isdigit(),
            node.tag in ("li", "ul", "ol"),
            node.size >= 200,
            0 < node.size < 2 * node.linked,
            node.parent < 0 or node.tag in ("html", "body"),
        )
    return out


class ContentModel:
    """Weights of an element's own evidence, and the log odds that each agreeing neighbour adds."""

    def __init__(self, weights: np.ndarray, agree: float):
        self.weights, self.agree = weights, agree

    def _message(self, odds: float) -> float:
        """Log odds that an element with these log odds lends to its neighbour."""
        half = self.agree / 2
        return float(np.logaddexp(-half, half + odds) - np.logaddexp(half, odds - half))

    def infer(self, evidence: np.ndarray, parents: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each element given the whole page, and the probability that it agrees with its parent."""
        up = (evidence @ self.weights).tolist()
        sent, above = [0.0] * len(up), [0.0] * len(up)
        for i in range(len(up) - 1, 0, -1):  # children before parents
            sent[i] = self._message(up[i])
            up[parents[i]] += sent[i]
        total = list(up)
        for i in range(1, len(up)):
            above[i] = total[parents[i]] - sent[i]
            total[i] += self._message(above[i])
        child, parent = np.array(up), np.array(above)
        same = self.agree + np.logaddexp(0, child + parent) - np.logaddexp(child, parent)
        return np.array(total), 1 / (1 + np.exp(-same))

    def marginals(self, nodes: list[Node]) -> np.ndarray:
        """Probability that each element is main text, given the whole page."""
        odds = self.infer(features(nodes), [n.parent for n in nodes])[0]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(pages: list[str], rounds: int = 800, ridge: float = 0.0005) -> ContentModel:
    """Fit the potentials to pages whose elements carry ``data-label``; one without has its parent's.

    Maximises the probability of the labels by gradient steps: what the labels show less what
    message passing expects.
    """
    parsed = [parse(p)[0] for p in pages]
    known = []
    for nodes in parsed:
        labels = np.array([n.label or 0 for n in nodes])
        parents = [n.parent for n in nodes]
        known.append((features(nodes), parents, labels, labels == labels[parents]))
    model = ContentModel(np.zeros(FEATURES), 1.0)
    size = sum(len(nodes) for nodes in parsed)
    for _ in range(rounds):
        step, agree = -ridge * model.weights, 0.0
        for evidence, parents, labels, same in known:
            odds, agreed = model.infer(evidence, parents)
            step = step + evidence.T @ (labels - 1 / (1 + np.exp(-odds))) / size
            agree += (same[1:] - agreed[1:]).sum() / size
        model = ContentModel(model.weights + 2.0 * step, model.agree + 2.0 * (agree - ridge * model.agree))
    return model


def labelled_pages() -> list[str]:
    """The labelled pages that come with the library."""
    return Path(__file__).with_name("labelled_pages.html").read_text(encoding="utf-8").splitlines()[1:]


def main_text(html: str | None, model: ContentModel) -> str:
    """The blocks of main text in page order, one to a line; empty if there are none."""
    nodes, runs = parse(html or "")
    chance = model.marginals(nodes) if runs else ()
    return "\n".join(text for node, text in runs if chance[node] > 0.5)


def extract_text(pages: DataFrame, model: ContentModel | None = None, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """Extract the main text of every page.

    Returns one row per input row: the id, the columns named in ``keep``, ``text`` and its
    length ``n_chars`` in code points.  White space inside a block becomes one space.  Null
    and empty pages have an empty text, and broken markup is read as far as it makes sense.
    """
    model = model or train(labelled_pages())

    @F.udf("string", useArrow=True)
    def extract(html: str | None) -> str:
        return main_text(html, model)

    found = pages.select(id_col, *keep, extract(F.col(html_col)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
