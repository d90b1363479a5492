"""Main text of web pages by the maximum-scoring subsequence of their tokens.

A page becomes a sequence of words and tags. Words score positive and tags negative; how negative
a tag is comes from labelled pages, those whose own markup names the article: tags that stand
outside articles cost much, tags used inside them next to nothing. One linear scan finds the
contiguous region with the highest sum. Elements that are no article text (menus, adverts, forms,
reader comments and the like) are left out of the sequence beforehand.

Null or empty html gives an empty text. Each page is read whole and on its own, so repeated
pages give equal results."""

from __future__ import annotations

import html as html_entities
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|head|iframe|textarea|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that never hold article text.
OUTSIDE_TAGS = frozenset("nav footer aside button dialog menu".split())
# Words of layout: a class, id or role of these and ``PLACE_WORDS`` alone names what surrounds an article.
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments disqus share social related "
    "complementary contentinfo".split()
)
READER_WORDS = frozenset("comment comments disqus".split())
PLACE_WORDS = frozenset(
    "area article articles author bar block body bottom box button buttons card col column container content count form global group "
    "header heading icon icons inner item items left link links list main media meta mobile module outer page panel post posts primary "
    "reply right row secondary section signup site slot stories story stream text thread title top unit widget wrap wrapper zone".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
# Open elements that the start of another one ends, and the elements beyond which it ends none.
CELLS = frozenset("table caption td th button".split())
ENDED_BY = {
    "li": (frozenset(["li"]), CELLS | {"ul", "ol", "menu"}),
    **{t: (frozenset(["dt", "dd"]), CELLS | {"dl"}) for t in ("dt", "dd")},
    **{t: (frozenset(["rt", "rp"]), CELLS | {"ruby"}) for t in ("rt", "rp")},
    **{t: (frozenset(["td", "th", "caption", "colgroup"]), frozenset(["tr", "table"])) for t in ("td", "th")},
    "tr": (frozenset(["tr", "caption", "colgroup"]), frozenset(["thead", "tbody", "tfoot", "table"])),
    **{t: (frozenset(["thead", "tbody", "tfoot", "caption", "colgroup"]), frozenset(["table"])) for t in ("thead", "tbody", "tfoot")},
}
TABLE_PARTS = frozenset("table caption colgroup thead tbody tfoot tr td th".split())
PARAGRAPH = frozenset(["p"])
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
WORD_SCORE = 1.0
LEAST_TAG_COST = 0.01
LAYOUT_COST = 5.0  # added to the tag of an element that stays although a word of layout names it
# How sure it is that an element holds no article text.
ALWAYS, READERS, NAMED, MENTIONED = 4, 3, 2, 1


def outside_rank(tag: str, attributes: str, in_article: bool) -> int:
    """How surely tag, class, id or role say that an element holds no article text; 0 if they don't.

    A form is as doubtful as an element named after layout, since some sites put the whole page in one.
    ``related-posts`` is ``NAMED`` after layout; ``related-work`` and ``has-sidebar`` only have it ``MENTIONED``."""
    if tag in OUTSIDE_TAGS or (tag == "header" and not in_article):
        return ALWAYS
    if tag in ("html", "body", "article", "main"):
        return 0
    rank = NAMED if tag == "form" else 0
    for m in ATTRIBUTE.findall(attributes):
        for name in "".join(m).lower().split():
            words = set(re.split(r"[^a-z0-9]+", name)) - {""}
            if words & OUTSIDE_WORDS:
                named = all(w in OUTSIDE_WORDS or w in PLACE_WORDS or w.isdigit() for w in words)
                rank = max(rank, (READERS if words & READER_WORDS else NAMED) if named else MENTIONED)
    return rank


def open_element(opened: list[tuple[str, int]], tags: frozenset[str], stops: frozenset[str]) -> int:
    """Place of the innermost open element of ``tags``, not looking beyond ``stops``; -1 if there is none."""
    for i in range(len(opened) - 1, -1, -1):
        if opened[i][0] in tags:
            return i
        if opened[i][0] in stops:
            return -1
    return -1


def page_tokens(page: str) -> list[tuple[str, str, bool, bool, float]]:
    """Tokens ``(tag, text, in_article, left_out, added_cost)``: text has tag '', a tag has no text.

    ``left_out`` marks what lies in an element that holds no article text. An element that is only
    named after layout stays, at a cost, if it holds most of the page's words and doesn't stand beside
    an article; one that merely mentions layout stays unless most of its words are links. Elements end where HTML ends them:
    at their closing tag, at a sibling that implies it, or with their parent."""
    tokens: list[tuple[str, str, bool]] = []
    opened: list[tuple[str, int]] = []  # open elements, each with its place in ``doubted`` or -1
    doubted: list[list[int]] = []  # rank, first token, end, words and linked words
    position = article = words = linked = always = 0
    in_link = False

    def add_text(text: str) -> None:
        nonlocal words, linked
        tokens.append(("", text, article > 0))
        if not always:
            n = len(text.split())
            words += n
            linked += n if in_link else 0

    def end(elements: list[tuple[str, int]], at: int) -> None:
        nonlocal always
        for _, i in elements:
            if i >= 0 and doubted[i][2] < 0:
                doubted[i][2:] = at, words - doubted[i][3], linked - doubted[i][4]
                always -= doubted[i][0] == ALWAYS

    for m in TOKEN.finditer(page):
        if m.start() > position:
            add_text(page[position : m.start()])
        position = m.end()
        if not m[3]:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if tag == "a":
            in_link = not closing
        if closing:
            stops = frozenset(["table"]) if tag in TABLE_PARTS else ENDED_BY[tag][1] if tag in ENDED_BY else CELLS
            i = open_element(opened, frozenset([tag]), stops)
            if i >= 0:
                last = i + 1 if tag in INLINE_TAGS else len(opened)
                end(opened[i:last], len(tokens) + 1)
                del opened[i:last]
            if tag in ("article", "main"):
                article = max(0, article - 1)
        else:
            for tags, stops in ([(PARAGRAPH, CELLS)] if tag in ENDS_PARAGRAPH else []) + ([ENDED_BY[tag]] if tag in ENDED_BY else []):
                i = open_element(opened, tags, stops)
                if i >= 0:
                    end(opened[i:], len(tokens))
                    del opened[i:]
            if tag in ("article", "main"):
                if article == 0:
                    end(opened, len(tokens))  # what should have ended before the article was never closed
                article += 1
            if tag not in VOID_TAGS:
                rank = outside_rank(tag, m[4], article > 0)
                opened.append((tag, len(doubted) if rank else -1))
                if rank:
                    doubted.append([rank, len(tokens), -1, words, linked])
                    always += rank == ALWAYS
        tokens.append((tag, "", article > 0))
    if position < len(page):
        add_text(page[position:])
    end(opened, len(tokens))

    out, costs = [False] * len(tokens), {}
    has_article = any(inside for _, _, inside in tokens)
    for rank, first, last, held, links in doubted:
        beside = has_article and not tokens[first][2]
        if rank >= READERS or (2 * links > held if rank == MENTIONED else beside or 2 * held <= words):
            out[first:last] = [True] * (last - first)
        else:
            costs[first] = LAYOUT_COST
    return [(*token, o, costs.get(i, 0.0)) for i, (token, o) in enumerate(zip(tokens, out))]


def tag_counts(pages: Iterator[str]) -> Counter:
    """How often each tag stands inside and outside articles: ``(tag, inside) -> count``."""
    return Counter((tag, inside) for page in pages for tag, _, inside, _, _ in page_tokens(page) if tag)


def tag_costs(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Cost of each tag: the log-odds of standing outside an article, never below a small cost."""
    costs = {}
    for tag in {t for t, _ in counts}:
        odds = (counts.get((tag, False), 0) + 1) / (counts.get((tag, True), 0) + 1)
        costs[tag] = max(LEAST_TAG_COST, math.log(odds))
    return costs


def learn_tag_costs(pages: DataFrame, html_col: str = "html", max_labelled_pages: int = 2000) -> dict[str, float]:
    """Tag costs from pages whose markup names their article.

    The weights are a small model, fitted on at most ``max_labelled_pages`` different labelled
    pages, taken in the order of a hash of their text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = tag_counts(batch["html"])
            yield pd.DataFrame([(t, i, n) for (t, i), n in found.items()], columns=["tag", "inside", "n"])

    labelled = pages.select(F.col(html_col).alias("html"), F.xxhash64(html_col).alias("hash")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    # Only hashes are sorted, so that no task gathers the pages themselves.
    last = labelled.select("hash").distinct().orderBy("hash").limit(max_labelled_pages).agg(F.max("hash")).first()[0]
    labelled = labelled.where(F.col("hash") <= F.lit(last)).select("html").distinct()
    counted = labelled.mapInPandas(count, "tag string, inside boolean, n long").groupBy("tag", "inside").agg(F.sum("n").alias("n"))
    return tag_costs({(r.tag, r.inside): r.n for r in counted.collect()})


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and exclusive end of the contiguous run with the highest sum (the first such run; the
    longest among equal ends). Empty when no score is positive."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(page: str | None, costs: dict[str, float]) -> str:
    """The article text of one page: one line per block, white space collapsed."""
    if not page:
        return ""
    tokens = [t for t in page_tokens(page) if not t[3] or t[0]]
    unknown = max([*costs.values(), 1.0]) / 2
    scores = [(0.0 if out else -costs.get(tag, unknown) - added) if tag else WORD_SCORE * len(text.split()) for tag, text, _, out, added in tokens]
    start, end = best_region(scores)
    blocks, block = [], []
    for tag, text, *_ in tokens[start:end]:
        if not tag:
            block.append(text)
        elif tag == "br":
            block.append("\n")
        elif tag not in INLINE_TAGS:
            blocks.append(block)
            block = []
    lines = (" ".join(html_entities.unescape("".join(b)).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", costs: dict[str, float] | None = None) -> DataFrame:
    """``id_col`` and ``text`` of every page. ``costs`` are learned from ``pages`` unless given."""
    costs = costs or learn_tag_costs(pages, html_col)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "text": [main_text(h, costs) for h in batch["html"]]})

    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return rows.mapInPandas(extract, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
