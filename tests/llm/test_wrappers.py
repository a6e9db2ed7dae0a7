from __future__ import annotations

import random
import time

from kwhouse.llm.dom import parse
from kwhouse.llm.wrappers import Slot, extract_main_text, main_texts, match


def page(i: int, title: str, paragraphs: list[str]) -> str:
    """An invented page of one template, whose parts carry no telling names."""
    body = "".join(f"<div class=t{i}x><p>{p}</div>" for p in paragraphs)
    return (
        f"<html><head><title>{title}</title><style>p{{}}</style></head><body><div class=k1><div class=q>The Daily</div></div>"
        f"<nav><a href=/>Home {i}</a></nav><!-- <p>no --><div class=main><h1>{title}</h1>{body}"
        f"<div class=q2>All rights reserved by us</div><form><p>Your mail {i}</p><button>Send</button></form></div>"
        f"<div id='comments'><p>Reader {i} says: {'great ' * 300}</p></div><script>var a='<p>x</p>' + {i}</script></body></html>"
    )


def test_template_goes_and_content_stays():
    pages = [page(i, f"Title {i}", [f"First &amp; {i}\n  line", "Same in all", f"Caf&eacute; {'w ' * i}"]) for i in range(9)]
    want = [f"Title {i}\nFirst & {i} line\nSame in all\nCafé {' '.join('w' * i)}".rstrip() for i in range(9)]
    assert main_texts(pages) == want


def test_single_pages_and_broken_markup():
    cases = {
        "": "",
        "just text": "just text",
        "<p>a<p>b<ul><li>c<li>d</ul>": "a\nb\nc\nd",
        "<body><article><header><h1>T</h1></header><b>x<br>y<p>z</b> w</article><footer>f": "T\nx y\nz w",
        "<article><p>1 < 2 and <i>3</i>&gt;2</p><aside>no</aside></article>": "1 < 2 and 3>2",
        "<div class='cookie-notice'>ok?</div><table><tr><td>a<td>b</table>": "a\nb",
        "<div>" * 3000 + "deep" + "</div>" * 3000: "deep",
    }
    for html, text in cases.items():
        assert main_texts([html]) == [text]


def test_copies_and_other_templates_keep_their_text():
    copy = page(1, "One", ["text " * 50])
    other = "<html><body><article><p>A page of another kind</p></article></body></html>"
    texts = main_texts([copy] * 6 + [other, page(2, "Two", ["more " * 60])])
    # two different pages are too few to tell the template's closing line from content
    assert texts[0] == texts[5] == "One\n" + " ".join(["text"] * 50) + "\nAll rights reserved by us"
    assert texts[6] == "A page of another kind"


def test_text_after_a_self_closed_icon_stays():
    html = "<article><p>a <svg class='i' d=\"x>y\" /> b</p><svg><path d='z'/><text>no</text></svg><p>c</p><SVG/><p>d</p></article>"
    assert main_texts([html]) == ["a b\nc\nd"]


def test_elements_around_the_article_are_no_asides():
    text = lambda i: f"Made-up story {i} " + f"with words of its own {i} " * 9
    story = lambda i: f"<h1>Title {i}</h1><p>{text(i)}</p>"
    menu = "<div class=menu><ul>" + "<li><a href=/>Some place</a></li>" * 40 + "</ul></div>"
    talk = lambda i: f"<div id=comments><article class=comment><p>{f'Reader {i} is glad. ' * 60}</p></article></div>"
    layouts = [
        "<body>{menu}<div class='content has-sidebar'><article>{story}</article></div>{talk}",
        "<body><form id=aspnetForm>{menu}<div class=page>{story}</div>{talk}</form>",
        "<body><form>{menu}<div class='social layout'><div class='share-page'>{story}</div></div></form><footer>We</footer>",
        "<body class=x><div class='site comments-open'>{menu}<div class=text>{story}</div>{talk}</div>",
        "<body><div class='widget'><main>{story}</main></div>{talk}",
    ]
    for layout in layouts:
        for n in (1, 2, 5):
            pages = [layout.format(menu=menu, story=story(i), talk=talk(i)) for i in range(n)]
            assert main_texts(pages) == [f"Title {i}\n{text(i).strip()}" for i in range(n)], (layout, n)


def test_highlighted_comments_stay_in_code():
    html = "<article><pre><code>x = 1 <span class=hljs-comment># one</span></code></pre><span class=share>Share</span></article>"
    assert main_texts([html]) == ["x = 1 # one"]


def test_what_articles_share_stays():
    body = "<h2>Summary</h2><div>In short</div><ul><li>Salt<li>Oil</ul><table><tr><td>1<td>2</table>" + "<p>Long text of the article. </p>" * 5
    copies = [f"<body><div class=menu{i}>x</div><div class=c><h1>T</h1><div class=date>May {i}</div>{body}</div>" for i in range(4)]
    rest = "Summary\nIn short\nSalt\nOil\n1\n2" + "\nLong text of the article." * 5
    assert main_texts(copies) == [f"T\nMay {i}\n{rest}" for i in range(4)]
    dishes = [f"<body><div class=c><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>Salt</ul><p>{f'Cook {i} ' * 30}</p>"
              f"<ol><li><a href='/'>Home</a></ol><div>All rights reserved</div></div>" for i in range(5)]
    assert main_texts(dishes) == [f"Dish {i}\nIngredients\nSalt\n{f'Cook {i} ' * 30}".strip() for i in range(5)]


def test_anchors_inside_the_article_are_no_asides():
    body = (
        "<article><h1>Guide</h1><h2 id='search'>Search</h2><p>Find it.</p><h2 id='notification-settings'>Settings</h2><p>Set it.</p>"
        "<section id='related-work'><h2>Related work</h2><p>Others did it.</p></section><!--><p>After an empty comment</p><!-- no -->"
        "<div data-id='menu'>Kept</div><div id='comment-list'><p>Reader: no</p></div><div class='share'>no</div></article>"
    )
    want = "Guide\nSearch\nFind it.\nSettings\nSet it.\nRelated work\nOthers did it.\nAfter an empty comment\nKept"
    assert main_texts([body]) == [want]
    assert main_texts(["<h2 id=search>Search</h2><p>In no article</p>"]) == ["Search\nIn no article"]


def test_long_lists_of_named_items_are_quick():
    items = lambda i: "".join(f"<li id='cite-{chr(97 + i % 26)}{'x' * (i // 26)}{'y' * j}'>Source {i} {j}</li>" for j in range(600))
    pages = [f"<article><h1>Title {i}</h1><p>{f'Text {i} ' * 50}</p><ol>{items(i)}</ol></article>" for i in range(32)]
    start = time.perf_counter()
    texts = main_texts(pages)
    assert time.perf_counter() - start < 15  # some seconds; it took minutes when every pair of items was compared
    assert all(text.count("Source") == 600 for text in texts)


def plain_match(one: Slot, two: Slot) -> int:
    """The most pairs, by trying every way to leave out children."""
    if one.label != two.label:
        return 0

    def best(a: list, b: list) -> int:
        if not a or not b:
            return 0
        return max(best(a[1:], b), best(a, b[1:]), best(a[1:], b[1:]) + plain_match(a[0], b[0]))

    return 1 + best(one.kids, two.kids)


def test_tree_matching_equals_brute_force():
    rng = random.Random(3)

    def tree(depth: int) -> str:
        tags = rng.sample(["div", "p", "h1", "ul", "pre"], rng.randint(0, 4)) if depth else []
        return "".join(f"<{t} class={rng.choice('ab')}>{tree(depth - 1) if t == 'div' else 'x'}</{t}>" for t in tags)

    for _ in range(300):
        one, two = (Slot([parse(tree(3))]) for _ in range(2))
        size, pairs = match(one, two)
        assert size == len(pairs) == plain_match(one, two)


def test_tree_matching_keeps_order():
    one, two = (Slot([parse(h)]) for h in ("<h1>a</h1><p>b</p><ul><li>c</ul>", "<ul><li>x</ul><h1>y</h1><p>z</p>"))
    assert match(one, two)[0] == 3  # the root, h1 and p; the list lies elsewhere


def test_rows_of_odd_tables(spark):
    rows = [(i, f"http://a.org/{i}", page(i, f"T{i}", [f"p{i}"])) for i in range(70)]
    rows += [(None, None, None), (3, "no url", "<p>x"), (3, "no url", "<p>x"), (5, "http://b.org", " ")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    out = sorted((str(r["page_id"]), str(r["url"]), r["text"]) for r in extract_main_text(pages).collect())
    want = [(str(i), f"http://a.org/{i}", f"T{i}\np{i}") for i in range(70)]
    want += [("None", "None", ""), ("3", "no url", "x"), ("3", "no url", "x"), ("5", "http://b.org", "")]
    assert out == sorted(want)
    assert extract_main_text(pages.limit(0)).collect() == []
