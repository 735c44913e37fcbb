"""Test wrapper induction and text extraction on synthetic sites with known article text."""

import html
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.literals import create_local_df
from demandloom.llm import expressions, html_tokens, queries, wrappers
from tests.llm.corpus import TextGenerator, read_table_rows

SCHEMA = "page_id long, url string, html string, text string, host string"


def induce_wrapper(*pages):
    page_exprs = (expressions.of_page(html_tokens.parse(page)[0]) for page in pages)
    return (
        str(reduce(expressions.generalise, page_exprs))
        .removeprefix("<#page>")
        .removesuffix("</>")
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<p>a</p>", "<p>b<p>c"], "(<p>#text</>)+"),
        (["<h1>a</h1><p>b</p>", "<p>c</p>"], "(<h1>#text</>)?<p>#text</>"),
        (["<h1>a</h1>", "<h1>b</h1><li>c<li>d"], "<h1>#text</>(<li>#text</>)*"),
        (["<dt>a<dd>b<dt>c<dd>d", "<dt>e<dd>f"], "(<dt>#text</><dd>#text</>)+"),
        (
            ['<div id="post-1"><a>a</a></div>', "<DIV ID=post-2><a>b</a>"],
            "<div.post>#links</>",
        ),
    ],
)
def test_mismatches_become_optional_and_repeated_groups(pages, expected):
    assert induce_wrapper(*pages) == induce_wrapper(*reversed(pages)) == expected


def test_detects_repeated_groups_of_any_length():
    entry = "".join(f"<{tag}>a</{tag}>" for tag in "h1 h2 h3 h4 h5 h6 pre".split())
    assert induce_wrapper(entry * 3) == f"({induce_wrapper(entry)})+"


def as_pattern(term):
    body = "".join(map(as_pattern, term.children)) or term.label
    if term.children and not expressions.is_group(term):
        body = f"<{term.label}>{body}</>"
    return f"(?:{body}){{{int(not term.optional)},{'' if term.repeated else 1}}}"


def as_tokens(element):
    inner = "".join(map(as_tokens, element.children))
    return f"<{element.label}>{inner}</>" if inner else element.label


TAG_SOUP_STRATEGY = st.lists(
    st.sampled_from("<p> </p> <div> </div> <li> <h2> </h2> x".split()), max_size=25
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TAG_SOUP_STRATEGY, min_size=1, max_size=4))
def test_wrapper_matches_all_training_pages(pages):
    trees = [html_tokens.parse("".join(tokens) + "x")[0] for tokens in pages]
    pattern = as_pattern(
        reduce(expressions.generalise, map(expressions.of_page, trees))
    )
    assert all(re.fullmatch(pattern, as_tokens(tree)) for tree in trees)


def test_parse_decodes_entities_and_strips_markup():
    page = """<head><title>t</title><script>x="</p>"</script><p title='a>b'>un<b>bro</b>ken<br>
        1 < 2 &amp;&#x20AC;&nbsp;<!-- <p>no --></i></div>next<style>p{}</style><p>open <a href="""
    assert html_tokens.parse(page)[1] == ["unbroken 1 < 2 &€", "next", "open"]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div> </div> <li> <a> <hr> <td> x y".split()),
        max_size=60,
    )
)
def test_each_text_block_in_tag_soup_maps_to_exactly_one_slot(tokens):
    tree, blocks = html_tokens.parse("".join(tokens))
    block_ids = [
        idx
        for slot in expressions.slots(expressions.of_page(tree))
        for idx in slot.marks
    ]
    assert sorted(block_ids) == list(range(len(blocks)))
    assert "".join(blocks).replace(" ", "") == "".join(
        token for token in tokens if token in "xy"
    )


def semantic_site(writer, title, body):
    comments = "".join(
        f"<article><p>{writer.text(90)}</article>" for _ in range(writer.randint(0, 3))
    )
    return f"""<body class=has-sidebar><form><header><h1>Site</h1></header>
        <div id=cookie-notice>{writer.text(9)}</div><main><article><header><h1>{title}</h1></header>
        {body}<aside>{writer.text(9)}</aside><div>Tell your friends</div>
        <section class=comments>{comments}</section></article></main></form>"""


def nameless_site(writer, title, body):
    """Render a page whose long legal boilerplate can only be detected by comparing pages."""
    menu = "".join(
        f"<li><a href=/>{word}</a>" for word in writer.words(writer.randint(2, 6))
    )
    teaser = f"<div class=zq>{writer.text(4)}</div>" * writer.randint(0, 1)
    return f"""<div><ul>{menu}</ul>{teaser}<div class=xk><h1>{title}</h1><div>{body}</div></div>
        <div class=vb>{"Terms apply. " * 200}</div></div>"""


def generate_site_pages():
    writer = TextGenerator(4)
    for page_id in range(30):
        render_page = (semantic_site, nameless_site)[page_id % 2]
        title, parts = writer.text(3), [
            writer.text(40) for _ in range(writer.randint(1, 6))
        ]
        tags = [writer.choice(["p", "p", "h2", "blockquote"]) for _ in parts]
        body = "".join(f"<{tag}>{part}</{tag}>" for tag, part in zip(tags, parts))
        url = f"https://{render_page.__name__}.example/{page_id}"
        yield page_id, url, render_page(writer, title, body), " ".join([title, *parts])


EDGE_CASE_PAGES = [
    (100, "http://empty.example", None, ""),
    (101, "http://empty.example", "", ""),
    (102, "http://empty.example", "<nav>only a menu</nav>", ""),
    (None, None, "plain &lt;text&gt;", "plain <text>"),
    *[
        (
            103,
            "http://copies.example",
            "<p>the same</p><footer>page</footer>",
            "the same",
        )
    ]
    * 4,
    (104, "http://long.example", "<p>word</p>" * 20_000, " ".join(["word"] * 20_000)),
    (105, "not a url", "<div>" * 3000 + "deep", "deep"),
]


def count_extracted_rows(spark, pages, **options):
    df = create_local_df(
        spark, [(*page[:3], "clash", "clash") for page in pages], SCHEMA
    )
    rows = wrappers.extract_main_text(df, **options).collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return Counter((row.page_id, row.url, row.text) for row in rows)


def test_extracts_exact_article_text(spark):
    pages = [*generate_site_pages(), *EDGE_CASE_PAGES]
    assert count_extracted_rows(spark, pages) == Counter(
        (n, url, text) for n, url, _, text in pages
    )


# Maps HTML templates to expected text. The title {0}, body {1} and other text {2} vary by page.
MISLEADING_LAYOUTS = {
    "<div class=content-sidebar-wrap><h2>{0}</h2><p>{1}<div class=sidebar>{2}": "{0} {1}",
    "<div class=page-ad-layout><div class=main-sidebar-wrap><p>{1}</div></div>": "{1}",
    "<article class='post category-social'><h2>{0}</h2><p>{1}</article>": "{0} {1}",
    "<article><h1>{0}</h1><div class='entry-content has-share-buttons'><p>{1}": "{0} {1}",
    "<article><h1>{0}</h1><p>{1}</p><div class=post-share><p>{2}": "{0} {1}",
    "<article><h1>{0}</h1><p>{2}</p><div class=comments-wrapper><p>{1}": "{0} {2}",
    "<article><h1>{0}</h1><h2>Ingredients</h2><p>{1}": "{0} Ingredients {1}",
    "<p>Welcome<h1>{0}</h1><div><h2>Ingredients</h2><p>{1}</div><p>Imprint": "{0} Ingredients {1}",
    "<article><p>{1}<table><tr><td><a href=/>{0}</a><td>{2}</table>": "{1} {0} {2}",
    "<div><p>{2}</p><div><p>{1}</div></div><ul><li><a href=/>{0}</a></ul>": "{2} {1}",
    "<article><p>{0} <span class=advert><span>{2}</span> now</span> <span>{1}</span>": "{0} {1}",
    "<article><p>{0}</article><div>-</div><article class=twin><p>{0}</article>": "{0}",
}


def test_preserves_article_text_despite_misleading_classes_and_repeated_text(spark):
    writer, pages = TextGenerator(8), []
    for site_id, (html_template, text_template) in enumerate(
        MISLEADING_LAYOUTS.items()
    ):
        for page_id in range(4):
            texts = writer.text(3), writer.text(60), writer.text(8)
            page, expected = html_template.format(*texts), text_template.format(*texts)
            pages.append((page_id, f"//{site_id}.example", page, expected))
    shared_body = writer.text(60)
    unique_body = writer.text(60)
    page = f"<article><p>{shared_body}</p><blockquote>So it goes</blockquote>"
    pages += [
        (page_id, "//quote.example", page, f"{shared_body} So it goes")
        for page_id in range(3)
    ]
    pages.append((3, "//quote.example", f"<article><p>{unique_body}", unique_body))
    assert count_extracted_rows(spark, pages) == Counter(
        (n, url, text) for n, url, _, text in pages
    )


def test_alignment_distinguishes_boilerplate_from_similar_optional_element(spark):
    writer, pages = TextGenerator(9), []
    for page_id in range(6):
        title = writer.text(3)
        lead = writer.text(9) * (page_id % 2)
        body = writer.text(40)
        page = f"<h1>{title}</h1><div>{lead}</div><p>{body}</p><div>Tell your friends</div>"
        pages.append(
            (page_id, "//a.example", page, " ".join(filter(None, [title, lead, body])))
        )
    assert count_extracted_rows(spark, pages) == Counter(
        (n, url, text) for n, url, _, text in pages
    )


def test_slot_limit_preserves_text_and_empty_input_returns_no_rows(spark):
    tags = ["p", "h2", "pre"]
    pages = [
        (n, "//a.example", f"<{tag}>text {n}</{tag}>") for n, tag in enumerate(tags)
    ]
    expected = Counter((n, "//a.example", f"text {n}") for n in range(3))
    assert count_extracted_rows(spark, pages, max_slots=1) == expected
    assert not count_extracted_rows(spark, [])


def generate_varied_pages():
    """Yield pages with one heading per layout and boilerplate shared by single-page layouts."""
    writer = TextGenerator(5)
    for page_id, layout in enumerate("aaabbbcccdddeeefghijk"):
        title, body = f"About {layout}", writer.text(40)
        css_class = "" if layout < "f" else "upper" if layout < "i" else "lower"
        boilerplate = css_class and f"<div class={css_class}>Tell your friends</div>"
        page = f"<article><h1>{title}</h1><p class={layout}>{body}</p>{boilerplate}</article>"
        yield page_id, "//varied.example", page, f"{title} {body}"


def generate_cross_page_evidence_pages():
    """Yield pages where repeatable divs and full-page forms are only evident from other pages."""
    writer = TextGenerator(6)
    for page_id, (layout, num_divs) in enumerate(zip("abc", (1, 1, 2))):
        parts = [writer.text(40) for _ in range(num_divs)]
        body = "".join(f"<div>{part}</div>" for part in parts)
        page = f"<h2 class={layout}>{layout}</h2>{body}"
        yield page_id, "//boxes.example", page, " ".join([layout, *parts])
        page = f"<form>{'<main>' * (num_divs - 1)}<p class={layout}>{parts[0]}</form>"
        yield page_id, "//forms.example", page, parts[0]


@pytest.mark.parametrize("max_slots", [1, 4, 10**6])
def test_uses_all_pages_of_host_regardless_of_max_slots(spark, max_slots):
    pages = [
        *generate_varied_pages(),
        *generate_cross_page_evidence_pages(),
        *generate_site_pages(),
    ]
    expected = Counter((n, url, text) for n, url, _, text in pages)
    assert count_extracted_rows(spark, pages, max_slots=max_slots) == expected


def test_deeply_nested_end_tags_do_not_close_outer_elements():
    tree, _ = html_tokens.parse(
        f"<div class=outer>{'<div>' * 200}a{'</div>' * 200}b</div>c"
    )
    assert [child.label for child in tree.children] == [
        "div.outer",
        html_tokens.TEXT_LABEL,
    ]


def test_removes_boilerplate_at_any_nesting_depth(spark):
    comments = "<div class=comment><article>remark" * 2000
    bodies = [
        "<nav>menu</nav><h1>Title</h1><p>story</p><footer>legal</footer>",
        f"<div>teaser</div><article><header><h1>Title</h1><nav>menu</nav></header>story{comments}",
        "<div class=sidebar>" * 2000
        + "<div class=sidebar>links</div><main>Title story</main>",
    ]
    pages = [
        (depth, f"//site{n}-{depth}.example", "<div>" * depth + body)
        for n, body in enumerate(bodies)
        for depth in (0, 77, 78, 79, 80, 3000)
    ]
    assert count_extracted_rows(spark, pages) == Counter(
        (n, url, "Title story") for n, url, _ in pages
    )


def test_job_returns_text_of_each_article_element(spark, small_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_table_rows(small_dir, "pages")
    }
    actual = (
        queries.wrapper_extraction(spark, small_dir).select("page_id", "text").collect()
    )
    assert dict(actual) == expected
