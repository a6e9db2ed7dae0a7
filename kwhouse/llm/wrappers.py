"""Main text of web pages by wrapper induction.

Pages of one host come from the same template. Their element trees are aligned one after the other with
a common tree, the wrapper, by simple tree matching: the best order-preserving match of children with
equal labels. Elements whose text stays the same from page to page belong to the template. The content
is the part of the wrapper that holds most of the text that varies; each page's text is what it has in
that place, without adverts, menus, comments and the like inside it. Those are known by tag and name, unless
they hold the article itself, as a form around the page or a class like "has-sidebar" does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Set

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.llm.common import join_side, materialized, read_table
from kwhouse.llm.dom import BLOCK, Element, parse

GROUP = 32  # pages of a host that share a wrapper
SHARE = 0.8  # of the varying text that a part must hold to be the place of the content
SAME = 0.9  # of the pages on which a text of the template is the same
FAINT = 0.2  # weight of text that doesn't vary

ASIDE_TAGS = frozenset("nav aside footer form button select dialog menu label".split())
#: Words in class, id or role that name parts of a page other than its article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices"
    " notification pager pagination popup promo promotion recommended related replies respond search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that hold other articles or readers' texts, which may be longer than the article.
OTHERS = frozenset("comment comments disqus recommended related replies respond".split())
#: Words that go with those in the id of such a part.
PARTS = frozenset("area box form list section thread wrapper".split())
OTHER_TAGS = frozenset("nav aside footer dialog".split())
#: Page headers; one inside an article holds the article's title.
HEADER = "header"
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre dl ul ol".split())
#: Their text is content even if it is the same on all pages; that of the second group not if it is all links, as in menus.
ALWAYS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
KEPT = ALWAYS | frozenset("li dt dd td th caption figcaption".split())
CODE = ("pre", "code")


STRAY = 0.01  # weight of short texts outside of paragraphs, lists and tables when prose is compared
LONG = 80  # characters of a text that is prose in any element


def names_of(element: Element, in_article: bool) -> tuple[str, ...]:
    """The words that tell what an element is for.

    An id often is the anchor of a heading or of a section of the article, so there it only counts if it
    says nothing but that readers' texts or other articles follow.
    """
    telling = not in_article or (element.anchor and (OTHERS | PARTS).issuperset(element.anchor))
    return element.names + element.anchor if telling and element.tag not in PROSE else element.names


def is_aside(element: Element, in_article: bool, in_code: bool = False) -> bool:
    """Whether tag or names say so; in code, the names of text-level elements are those of a highlighter."""
    if element.tag in ("html", "body", "main", "article"):
        return False
    if in_code and element.tag not in BLOCK:
        return element.tag in ASIDE_TAGS
    names = names_of(element, in_article)
    head = element.tag == HEADER or HEADER in names
    return element.tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(names) or (head and not in_article)


class Region:
    """A page, or an element in it that looks like an aside, without the regions inside it."""

    __slots__ = ("element", "other", "outer", "prose", "titled")

    def __init__(self, element: Element, outer: Region | None = None) -> None:
        self.element, self.outer, self.titled = element, outer, False
        self.other = element.tag in OTHER_TAGS or not OTHERS.isdisjoint(element.names + element.anchor)
        self.prose: dict[int, float] = {}  # weight of each text outside of links, by hash

    def chain(self) -> list[Region]:
        """This region and those around it, without the page."""
        return [self, *self.outer.chain()] if self.outer else []


def survey(root: Element) -> tuple[list[Region], set[int]]:
    """The regions of a page, itself first, and the elements that are no asides as they hold its main part or article."""
    regions, mains = [Region(root)], []
    articles: list[list] = []  # region, and whether there is a title inside

    def walk(element: Element, region: Region, article: list | None, in_article: bool, in_code: bool, in_prose: bool) -> None:
        for kid in element.kids:
            if isinstance(kid, str):
                text = " ".join(kid.split())
                if text:
                    region.prose[hash(text)] = len(text) * (1 if in_prose or len(text) >= LONG else STRAY)
                continue
            inner, around = region, article
            if is_aside(kid, in_article, in_code):
                inner = Region(kid, region)
                regions.append(inner)
            if kid.tag == "main":
                mains.append(region)
            elif kid.tag == "article" and article is None and OTHERS.isdisjoint(kid.names + kid.anchor):
                around = [region, False]
                articles.append(around)
            elif kid.tag == "h1":
                for r in inner.chain():
                    r.titled = True
                if article:
                    article[1] = True
            if kid.tag != "a":
                below = in_article or kid.tag in ("article", "main"), in_code or kid.tag in CODE
                walk(kid, inner, around, *below, kid.tag in KEPT or (in_prose and kid.tag not in BLOCK))

    walk(root, regions[0], None, False, False, False)
    sure = [r for r, titled in articles if (titled or len(articles) == 1) and not any(o.other for o in r.chain())]
    return regions, {id(r.element) for region in mains + sure for r in region.chain()}


def differ(one: dict[int, float], two: dict[int, float]) -> bool:
    """Whether two pages have different prose, and not the same article with another date, say."""
    return sum(w for text, w in one.items() if text in two) < SHARE * max(sum(one.values()), sum(two.values()))


def add_largest(regions: list[Region], shown: set[int], fixed: set[int]) -> None:
    """Adds to ``shown`` a region that has more prose than all that is shown, and what lies around it."""
    inside, best, most = 0.0, None, 0.0
    for region in regions:
        chain = region.chain()
        prose = sum(w for text, w in region.prose.items() if text not in fixed)
        if all(id(r.element) in shown for r in chain):
            inside += prose
        elif prose > most and all(r.titled or not r.other for r in chain):
            best, most = chain, prose
    if best and most > inside + (LONG if inside >= 1 and not best[0].titled else 0):  # a short note is no article
        shown.update(id(r.element) for r in best)


def label_of(element: Element) -> tuple:
    return element.tag, element.names, element.anchor


class Slot:
    """Elements with the same label below one parent: on one page, or on all pages aligned so far."""

    __slots__ = ("aside", "elements", "kids", "label", "pages", "size", "texts", "wrapper")

    def __init__(self, elements: list[Element], shown: Set[int] = frozenset(), in_article: bool = False) -> None:
        first = elements[0]
        self.label, self.elements = label_of(first), elements
        self.aside = int(is_aside(first, in_article))  # summed over pages; those that hold the article count against it
        if self.aside and any(id(e) in shown for e in elements):
            self.aside = -1
        in_article = in_article or first.tag in ("article", "main")
        below: dict[tuple, list[Element]] = {}
        texts: list[str] = []
        waiting = [k for e in reversed(elements) for k in reversed(e.kids)]
        while waiting:
            kid = waiting.pop()
            if isinstance(kid, str):
                texts.append(kid)
            elif kid.tag in BLOCK:
                below.setdefault(label_of(kid), []).append(kid)
            else:  # text-level elements belong to the text around them
                waiting.extend(reversed(kid.kids))
        text = " ".join("".join(texts).split())
        self.size, self.texts, self.pages = len(text), Counter([hash(text)]), 1
        self.kids = [Slot(same, shown, in_article) for same in below.values()]
        self.wrapper: Slot = self

    def is_template(self) -> bool:
        return self.pages > 2 and self.texts.most_common(1)[0][1] >= SAME * self.pages

    def weight(self) -> float:
        """Characters of text, over all pages; those that don't vary count little."""
        if self.aside > 0:
            return 0.0
        return self.size * (FAINT if self.is_template() else 1.0) + sum(k.weight() for k in self.kids)


def match(one: Slot, two: Slot) -> tuple[int, list[tuple[Slot, Slot]]]:
    """Simple tree matching: the most pairs of slots that agree in label, parents and order."""
    if one.label != two.label:
        return 0, []
    shared = {k.label for k in one.kids}.intersection(k.label for k in two.kids)  # others can't be in a pair
    left, right = ([k for k in slot.kids if k.label in shared] for slot in (one, two))
    best: list[tuple[int, list]] = [(0, [])] * (len(right) + 1)
    for a in left:
        row = [(0, [])]
        for j, b in enumerate(right):
            choice = max(row[j], best[j + 1], key=lambda x: x[0])
            if a.label == b.label:
                n, pairs = match(a, b)
                if best[j][0] + n > choice[0]:
                    choice = best[j][0] + n, [*best[j][1], *pairs]
            row.append(choice)
        best = row
    return best[-1][0] + 1, [(one, two), *best[-1][1]]


def align(wrapper: Slot, page: Slot, counts: bool = True) -> None:
    """Adds a page to the wrapper: its counts where they match, its own slots where they don't.

    A near copy of another page doesn't count: what the two share need not be the template's.
    """
    _, pairs = match(wrapper, page)
    for ours, theirs in pairs:
        theirs.wrapper = ours
    matched = {id(theirs) for _, theirs in pairs}
    for ours, theirs in pairs:
        ours.aside += theirs.aside
        if counts:
            ours.pages += 1
            ours.size += theirs.size
            ours.texts.update(theirs.texts)
        ours.kids += [k for k in theirs.kids if id(k) not in matched]


def content_place(wrapper: Slot) -> Slot:
    """The deepest slot that holds nearly all of the varying text and has no prose beside it."""
    while True:
        weights = [k.weight() for k in wrapper.kids]
        best = max(range(len(weights)), key=weights.__getitem__, default=None)
        if best is None or weights[best] < SHARE * wrapper.weight() or not weights[best]:
            return wrapper
        inner = wrapper.kids[best]
        beside = any(w and k.label[0] in PROSE for k, w in zip(wrapper.kids, weights) if k is not inner)
        if beside or inner.label[0] in PROSE:
            return wrapper
        wrapper = inner


def _slots(top: Slot) -> list[Slot]:
    found = [top]
    for slot in found:
        found.extend(slot.kids)
    return found


def all_links(element: Element) -> bool:
    return all(not k.strip() if isinstance(k, str) else k.tag == "a" or all_links(k) for k in element.kids)


def text_of(elements: list[Element], left_out: set[int], shown: set[int], in_article: bool) -> str:
    """The blocks of text in page order, one to a line; asides only if they are ``shown``."""
    blocks, words = [], []

    def end() -> None:
        text = " ".join("".join(words).split())
        if text:
            blocks.append(text)
        words.clear()

    def walk(element: Element, in_article: bool, in_code: bool) -> None:
        for kid in element.kids:
            if isinstance(kid, str):
                words.append(kid)
            elif kid.tag == "br":
                words.append(" ")
            elif id(kid) not in left_out and (id(kid) in shown or not is_aside(kid, in_article, in_code)):
                if kid.tag in BLOCK:
                    end()
                walk(kid, in_article or kid.tag in ("article", "main"), in_code or kid.tag in CODE)
                if kid.tag in BLOCK:
                    end()

    for element in elements:
        walk(element, in_article or element.tag in ("article", "main"), element.tag in CODE)
        end()
    return "\n".join(blocks)


def main_texts(pages: list[str]) -> list[str]:
    """The main text of each of several pages that share a template."""
    roots = {html: parse(html) for html in dict.fromkeys(pages)}  # copies of a page say nothing about the template
    surveys = {html: survey(root) for html, root in roots.items()}
    prose: dict[str, dict[int, float]] = {}  # of pages that differ in it
    for html, (regions, _) in surveys.items():
        own = {text: w for r in regions if not any(o.other for o in r.chain()) for text, w in r.prose.items()}
        if all(differ(own, other) for other in prose.values()):
            prose[html] = own
    seen = Counter(text for html in prose for text in {t for r in surveys[html][0] for t in r.prose})
    fixed = {text for text, n in seen.items() if len(prose) > 2 and n >= SAME * len(prose)}
    for regions, shown in surveys.values():
        add_largest(regions, shown, fixed)
    trees = {html: Slot([root], surveys[html][1]) for html, root in roots.items()}
    wrapper = Slot([Element("")])
    wrapper.pages, wrapper.texts = 0, Counter()
    for html, tree in trees.items():
        align(wrapper, tree, html in prose)
    place = content_place(wrapper)
    out = {}
    for html, tree in trees.items():
        slots, shown = _slots(tree), surveys[html][1]
        shown.update(id(s.elements[0]) for s in slots if s.wrapper.aside < 0 and len(s.elements) == 1)
        here = [s for s in slots if s.wrapper is place]
        if not here:  # another template than most pages of the host
            here = [content_place(Slot([roots[html]], shown))]
        same = [s for s in slots if s.wrapper.is_template() and s.size and not s.kids and s.label[0] not in ALWAYS and s not in here]
        left_out = {id(e) for s in same if s.label[0] not in KEPT or all(map(all_links, s.elements)) for e in s.elements}
        out[html] = text_of([e for s in here for e in s.elements], left_out, shown, place is not wrapper)
    return [out[html] for html in pages]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``; the text is empty if there is none.

    The pages of a host are dealt into groups of about ``GROUP``, each with a wrapper of its own, so that
    a host of any size is spread over the tasks. Pages without a host form one "host". Null counts as an
    empty page; equal pages have equal texts within a group.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    groups = materialized(pages.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups")))
    dealt = join_side(pages, groups, "host", F.col("page_id"))
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("page_id", "url"), F.col("groups"))).drop("groups")

    def extract(table: pa.Table) -> pa.Table:
        texts = main_texts(table["html"].to_pylist())
        return table.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    kind = pages.schema["page_id"].dataType.simpleString()
    return dealt.groupBy("host", "group").applyInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_main_text(read_table(spark, folder, "pages", "page_id url html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
