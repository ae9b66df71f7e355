"""Tests for main text extraction. All pages, including their notices and comments, are synthetic."""

import html
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import index_by_id, prose, read_table_rows
from trailmill.llm import jobs
from trailmill.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    train_block_classifier,
)
from trailmill.llm.min_cut import find_source_side
from trailmill.schemas import literal_table

FIRST, SECOND, OTHER = (" ".join(prose(seed, 40).split()) + "." for seed in range(3))
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a></ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes</p><p>{SECOND}</p>"
ARTICLE_BLOCKS = ["Title", FIRST, "Yes", SECOND]
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Tab</title><style>p{{}}</style><script>x="</p>"</script></head>
        <body class=has-sidebar><header><h1>Site</h1><nav>{MENU}</nav></header><div class=cookieNotice>{OTHER}</div>
        <main><article>{ARTICLE_HTML}<footer>{OTHER}</footer></article>
        <section id=comments><article><p>{OTHER * 9}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><form><label>Mail</label><button>Send</button></form><footer>{OTHER}</footer>""",
    "interrupted": f"""<article><header><h1><a href=/self>Title</a></h1></header><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><p>Yes</p><aside>{OTHER}</aside><p hidden>{OTHER}</p>
        <div style="display: none">{OTHER}</div><!-- <p>{OTHER}</p> --><p>{SECOND}</p>{MENU}</article>""",
    "named divs": f"""<div id=top-menu>{MENU}</div><div class="layout with-sidebar"><div class=post>{ARTICLE_HTML}</div>
        <div class=sidebar><p>{OTHER}</p></div></div><div class=footer>{OTHER}</div>""",
    "nameless divs": f"""<div>{MENU}</div><div>{OTHER}</div><div><h1>Title</h1><div><div>{FIRST}</div><div>Yes</div>
        <div>{SECOND}</div></div></div><div>{f"<div><b>reader</b><p>{OTHER}</p></div>" * 3}</div><div>© 2020</div>""",
    "site name as heading": f"""<title>Title|Us</title><div><div><h1>Us</h1><p>{OTHER}</p></div>
        <div>{ARTICLE_HTML.replace("h1", "h2")}</div><div>{f"<p>{OTHER}</p>" * 12}</div></div>""",
    "nameless comments": f"<div>{ARTICLE_HTML}<div><h3>2 Comments</h3><p>{OTHER}</p><p>{OTHER}</p></div></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td>{OTHER}<tr><td>© 2020</table>",
    "page in a form": f"<body><form><div>{MENU}</div><div>{ARTICLE_HTML}</div><div class=legal>{OTHER}</div></form>",
    "teasers": f"<article><h2>More</h2><p>{OTHER}</p></article><article>{ARTICLE_HTML}</article>",
    "line breaks": f"<nav>{MENU}</nav><div><h1>Title</h1>{FIRST}<br><br>Yes<br/> <br/>{SECOND}</div><div>© 2020</div>",
    "adverts within lines": f"""<article><h1>Title</h1><p>{FIRST} <span class=ad><b>Buy</b> now</span></p>
        <ins class=adsbygoogle>Buy</ins><p>Yes</p><cookie-banner>{OTHER}</cookie-banner>
        <div aria-label=Advertisement>{OTHER}</div><p>{SECOND}</p></article>""",
    "topics as classes": f"""<title>Us</title><article class="post category-social tag-search">
        {ARTICLE_HTML.replace("h1", "h2")}</article><footer>{OTHER}</footer>""",
    "wrapper without a headline": f"""<div class=content-sidebar-wrap><article>{ARTICLE_HTML.replace("h1", "p")}</article>
        <aside>{OTHER}</aside></div>""",
    "comments without a box": f"<article>{ARTICLE_HTML}<h3>3 Comments</h3><p>{OTHER}</p><div><p>{OTHER}</div></article>",
    "comments in the article": f"<article>{ARTICLE_HTML}<ol class=commentlist><li>{OTHER}</ol><div id=disqus_thread>{OTHER}",
    "unclosed": f"</div></p><NAV>{MENU}</NAV><Article><H1>Title</H1><p><b>{FIRST}<br><p>Yes<p><i>{SECOND}",
}


def create_pages_df(spark, pages):
    return literal_table(spark, list(pages.items()), "name string, html string")


def extract_texts(spark, pages, weights=PRIOR_WEIGHTS):
    return {
        row.name: row.text
        for row in extract_main_text(create_pages_df(spark, pages), weights)
        .drop("html")
        .collect()
    }


def test_extracts_article_from_every_layout_before_and_after_training(
    spark, sample_dir
):
    trained_weights = train_block_classifier(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), max_training_pages=100
    )
    assert trained_weights != PRIOR_WEIGHTS
    for weights in (PRIOR_WEIGHTS, trained_weights):
        texts = extract_texts(spark, LAYOUTS, weights)
        assert {
            name: text
            for name, text in texts.items()
            if text.split("\n\n") != ARTICLE_BLOCKS
        } == {}


def test_extracts_full_text_split_across_containers(spark, sample_dir):
    paragraph_groups = [
        [FIRST, SECOND],
        [OTHER],
        [SECOND, "Yes", FIRST, OTHER, SECOND, FIRST],
    ]

    def wrap_groups(wrapper):
        return "".join(
            wrapper.format("".join(f"<p>{text}</p>" for text in texts))
            for texts in paragraph_groups
        )

    sections = wrap_groups("<section><div>{}</div></section>")
    paragraphs = [text for texts in paragraph_groups for text in texts]
    bodies = {
        "sections": (
            f"<h1>Title</h1><div>{sections}<section><p>End</p></section></div>",
            [*paragraphs, "End"],
        ),
        "deep divs": (
            f"<h1>Title</h1><div>{wrap_groups('<div>' * 6 + '{}' + '</div>' * 6)}</div>",
            paragraphs,
        ),
        "lead by the headline": (
            f"<div><h1>Title</h1><p>{FIRST * 2}</div><div>{sections}</div>",
            [FIRST * 2, *paragraphs],
        ),
        "headline in a section": (
            f"<section><h1>Title</h1><p>{FIRST * 9}</section>{sections}",
            [FIRST * 9, *paragraphs],
        ),
    }
    page_template = f"<body><div>{MENU}</div>{{}}<div class=sidebar><p>{OTHER}</p></div><div>© 2020</div>"
    pages = {name: page_template.format(body) for name, (body, _) in bodies.items()}
    expected = {
        name: "\n\n".join(["Title", *texts]) for name, (_, texts) in bodies.items()
    }
    trained_weights = train_block_classifier(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), max_training_pages=100
    )
    for weights in (PRIOR_WEIGHTS, trained_weights):
        assert extract_texts(spark, pages, weights) == expected


def test_keeps_article_content_that_resembles_boilerplate(spark):
    snippets = {
        "Setting up": "<h2><a href=#setting-up>{}</a></h2>",
        "All of this sentence is a link.": "<p><a href=/more>{}</a></p>",
        "In a header": "<section><header><h2>{}</h2></header></section>",
        "Styled": "<h2 class=section-header>{}</h2>",
        "Column": "<table><tr class=header><th>{}</table>",
        "Binary search": "<section id=binary-search><h2>{}</h2></section>",
        "Cookies": "<h2><span id=Cookies>{}</span></h2>",
        "Related work": "<section><h2>{}</h2></section>",
        "# remark": "<pre><span class=comment>{}</span></pre>",
        "Comments\n\nLoops": "<h2>Comments</h2><h2>Loops</h2>",
    }
    pages = {
        text: f"<article>{ARTICLE_HTML.replace('<p>Yes</p>', snippet.format(text))}"
        for text, snippet in snippets.items()
    }
    assert extract_texts(spark, pages) == {
        text: "\n\n".join(["Title", FIRST, text, SECOND]) for text in snippets
    }


def generate_pages():
    """Yield ``(html, expected_blocks)`` for every combination of wrapper, header, container, insert and sibling."""
    wrappers = ["{}", "<main>{}</main>", "<div id=page><div>{}</div></div>"]
    headers = {
        "<h1>Title</h1>": ["Title"],
        f"<div class=intro><h1>Title</h1><p>{OTHER}</p></div>": ["Title", OTHER],
        f"<div><h1><a href=/self>Title</a></h1></div><div><p>{OTHER}</p></div>": [
            "Title",
            OTHER,
        ],
    }
    containers = [
        "{}<div class=article-body>{}</div>",
        "{}<div>{}</div>",
        "{}<article>{}</article>",
        "<div>{}{}</div>",
        '<article>{}<div class="entry-content social-science">{}</div></article>',
        '<article>{}<div class="legal-history">{}</div></article>',
    ]
    inserts = {
        "": [],
        f"<section><h2>Response</h2><p>{OTHER}</p></section>": ["Response", OTHER],
        f"<h2><a href=/x>Linked</a></h2><p>{OTHER}</p>": ["Linked", OTHER],
        "<ul><li>Plain item<li><a href=/x>Linked item</a></ul>": [
            "Plain item",
            "Linked item",
        ],
        "<table><tr><td><a href=/fr>France</a><td>68</table>": ["France", "68"],
        f"<div class=share-buttons>{MENU}</div><div class=ad>{OTHER}</div>": [],
    }
    siblings = [
        "",
        "<article><p>Read also how another story ended.</p></article>",
        f"<aside><p>{OTHER * 20}</p></aside>",
    ]
    for initial, wrapper, header, container, insert, sibling, num_trailing in product(
        "TU", wrappers, headers, containers, inserts, siblings, (0, 3)
    ):
        body = f"<p>{FIRST}</p>" * 4 + insert + f"<p>{SECOND}</p>" * num_trailing
        page = f"<title>{initial}itle</title><div>{MENU}</div>{wrapper.format(container.format(header, body) + sibling)}"
        yield f"{page}<footer>© 2020</footer>", [
            *headers[header],
            *[FIRST] * 4,
            *inserts[insert],
            *[SECOND] * num_trailing,
        ]


def test_extracts_full_article_without_boilerplate_from_generated_layouts(
    spark, sample_dir
):
    expected = {page: "\n\n".join(texts) for page, texts in generate_pages()}
    trained_weights = train_block_classifier(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), max_training_pages=100
    )
    for weights in (PRIOR_WEIGHTS, trained_weights):
        texts = extract_texts(spark, {page: page for page in expected}, weights)
        assert [page for page, text in texts.items() if text != expected[page]] == []


def test_extracts_body_after_long_lead_in_headline_container(spark):
    texts = [" ".join(prose(seed, 40).split()) + "." for seed in range(9)]

    def render_container(start_tag, heading, paragraphs):
        return f"<{start_tag}>{heading}{''.join(f'<p>{text}</p>' for text in paragraphs)}</{start_tag.split()[0]}>"

    wrappers = ["{}", "<main>{}</main>", "<div id=page>{}</div>"]
    header_tags = [
        "div",
        "div class=intro",
        "div class=hero",
        "header",
        "div class=post-header",
        "section class=lead",
    ]
    body_tags = [
        "div",
        "div class=content",
        "div id=story",
        "div class=article-body",
        "section",
    ]
    expected = {}
    for wrapper, header_tag, num_leads, body_tag in product(
        wrappers, header_tags, range(4), body_tags
    ):
        article = wrapper.format(
            render_container(header_tag, "<h1>Title</h1>", texts[:num_leads])
            + render_container(body_tag, "", texts[3:])
        )
        page = f"<title>Title</title><div>{MENU}</div>{article}<footer>© 2020</footer>"
        expected[page] = "\n\n".join(["Title", *texts[:num_leads], *texts[3:]])
    for banner in (
        f"<header><h1>Us</h1>{MENU}</header>",
        f"<div class=site-header><h1>Us</h1><p>{OTHER}</p></div>",
    ):
        expected[
            f"<title>Us</title>{banner}{render_container('div', '', texts[3:])}"
        ] = "\n\n".join(texts[3:])
    actual = extract_texts(spark, {page: page for page in expected})
    assert [page for page, text in actual.items() if text != expected[page]] == []


def test_handles_html_entities_whitespace_and_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        "<html><head><title>Tab</title></head></html>": "",
        f"<nav>{MENU}</nav><div class=ad>{OTHER}</div>": "",
        FIRST: FIRST,
        "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600;&nbsp;<b>bo</b>ld<br>&amp;lt; ": "a&b <p> é😀 bold &lt;",
        f"<article><p>x &#{'9' * 5000}; y<![odd]]><p>see <a href=/>this</a> page": "x � y\n\nsee this page",
        "<article><h2>List</h2><ul><li>one<li>two</ul><blockquote>said</blockquote>": "List\n\none\n\ntwo\n\nsaid",
    }
    pages = {str(index): page for index, page in enumerate(expected)}
    assert extract_texts(spark, pages) == {
        name: expected[page] for name, page in pages.items()
    }


def test_very_long_and_deeply_nested_pages_are_not_truncated(spark):
    paragraphs = [f"Paragraph number {number}." for number in range(30_000)]
    pages = {
        "long": "<article><p>" + "<div class=ad>Buy</div><p>".join(paragraphs),
        "deep": "<div>" * 30_000 + FIRST,
    }
    assert extract_texts(spark, pages) == {
        "long": "\n\n".join(paragraphs),
        "deep": FIRST,
    }


def test_training_without_informative_markup_returns_prior_weights(spark):
    for pages in ({}, {"null": None, "plain": f"<div>{FIRST}</div>"}):
        assert train_block_classifier(create_pages_df(spark, pages)) == PRIOR_WEIGHTS


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    result = index_by_id(jobs.page_texts(spark, sample_dir), "page_id")
    for page in read_table_rows(sample_dir, "pages"):
        parts = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1].split(
            "<p>"
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        assert result[page["page_id"]][1:4] == (page["url"], text, len(text))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 5)), max_size=14
    ),
)
def test_min_cut_minimizes_cost_and_assigns_ties_to_sink(node_scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(node_scores, labels)
            if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(find_source_side(node_scores, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )
