"""Layout tests using synthetic pages modeled on common site builders.

In each page template, [brackets] mark the article blocks. A bracketed number expands to that many distinct paragraphs,
and each tilde expands to a distinct boilerplate sentence.
"""

import re
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose
from trailmill.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    train_block_classifier,
)
from trailmill.llm.html_layout import page_blocks
from trailmill.schemas import literal_table

TITLE = "How rivers shape towns"
TAB = f"<title>{TITLE} | The Daily</title>"
H1 = f"<h1>[{TITLE}]</h1>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/c>Contact</a></ul>"
LONG_BOILERPLATE = "<p>~</p>" * 10

WRAPPERS = {
    "widgets": f"""{TAB}<div class=x-widget-wrap><div class=x-widget>{H1}</div><div class=x-widget>[2]</div>
        <div class=x-widget>[3]</div></div><div class=x-footer><p>~</p></div>""",
    "post in a widget": f"""{TAB}<div class="widget Blog"><h3>[{TITLE}]</h3><div class=post-body>[2]</div></div>
        <div class=sidebar><div class="widget Text">{LONG_BOILERPLATE}</div></div>""",
    "layout class": f"{TAB}{H1}<div class=layout-sidebar-right><div>[6]</div><div class=sidebar><p>~</p></div></div>",
    "subject class": f"{TAB}<nav>{MENU}</nav>{H1}<div class=legal-content>[6]</div>",
    "state class": f'{TAB}{H1}<div class="post comments-open">[6]</div><div id=comments><p>~</p></div>',
    "folded text": f'{TAB}<article>{H1}[1]<div class="subscribe-truncate ad-free">[7]</div></article>',
    "page in a form": f"<title>Us</title><form><div id=nav>{MENU}</div><div><h2>[{TITLE}]</h2>[4]</div></form>",
}
SHORT_ARTICLES = {
    "beside a sidebar": f"{TAB}<div>{H1}[1]</div><div class=theme-sidebar>{LONG_BOILERPLATE}</div>",
    "above a footer": f"{TAB}<article>{H1}<p>[Brief news today.]</p></article><div class=global-footer>{LONG_BOILERPLATE}</div>",
    "above replies": f"{TAB}<article>{H1}[1]</article><div class=x-responses>{'<div><p>~</p></div>' * 9}</div>",
}
CONTINUATIONS = {
    "after an advert": f"{TAB}<div><div>{H1}[4]</div><div class=ad>Buy</div><div>[2]</div></div><div>© 2020</div>",
    "in the main part": f"{TAB}<main><div class=a>{H1}[4]</div><div class=b><h2>[Later]</h2>[2]</div></main>",
    "in rows": f"""{TAB}<div class=row><div class=txt>{H1}[4]</div></div><div class=row><img src=x></div>
        <div class=row><h2>[Later]</h2><div class=txt>[1]</div></div>""",
    "under several headlines": "<div><div><h1>[One]</h1>[3]</div><div><h1>[Two]</h1>[2]</div><div><h1>[End]</h1>[1]",
    "but not in another column": f"{TAB}<div id=left>{H1}[4]</div><div id=right><h3>About me</h3><p>~<p>~</div>",
}
HEADERS = {
    "page header": f"""{TAB}<div><div class=page-header>{H1}</div><div class=col-md-8>[5]</div>
        <div class=col-md-4><div><h4>Find</h4></div><div><h4>Categories</h4>{MENU}</div></div></div>""",
    "before the article": f"{TAB}<header class=masthead>{H1}<h2>[A look at maps]</h2></header><article>[5]</article>",
    "before the main part": f"{TAB}<nav>{MENU}</nav><header>{H1}[1]</header><main>[4]</main>",
    "under another title": f"<title>The Daily</title><header>{H1}</header><div>[5]</div>",
    "with a byline": f"{TAB}<div class=page-header>{H1}<div><a href=/u>Author</a></div></div><div>[5]</div>",
    "long name of a site": f"<header><h1>The Greater Valley Evening Post</h1></header><article><h2>[{TITLE}]</h2>[3]",
}
CONTENT_LAYOUTS = {
    "sections by id": f"""{TAB}<div role=main>{H1}[2]<div class=section id=login-and-cookies>
        <h2>[Login and cookies]</h2>[2]</div><div class=section id=search><h2>[Search]</h2>[2]</div></div>""",
    "headings by id": f"{TAB}<article>{H1}[2]<h2 id=navigation>[Navigation]</h2>[1]<h2 id=cookies>[Cookies]</h2>[1]",
    "discussion in a paper": f"""{TAB}<div>{H1}<div id=results class=sec><h2>[Results]</h2>[5]</div>
        <div id=discussion class=sec><h2>[Discussion]</h2>[3]</div></div>""",
    "quotes and cards": f"""{TAB}<article>{H1}[2]<blockquote>[1]<footer>[A mayor]</footer></blockquote>
        <div class=card><div class=card-header>[Key facts]</div><div class=card-body>[1]</div></div>[1]</article>""",
    "closing table": f"{TAB}<div>{H1}[3]<div><h2>[Figures]</h2><table><tr><td>[North]<td>[South]</table></div></div>",
    "cookies to eat": f"{TAB}<div class=post>{H1}<p>[We use cookies as the base of this cake.]</p>[3]</div>",
}
BOILERPLATE_LAYOUTS = {
    "compound names": f"""{TAB}<div>{H1}[5]<div id=usercomments><p>~<p>~</div><div class=adbox>~</div>
        <div id=pagefooter><p>~</div><div id=cookiebar><p>~</div><div class=werbung>~</div></div>""",
    "data attributes": f"""{TAB}<article>{H1}[2]<div data-component=ad-slot><p>~</p></div>[2]
        <section><h2>More on this story</h2>{MENU}</section><div data-testid=comments><p>~</p></div></article>""",
    "labels": f"""{TAB}<article>{H1}[2]<div><p>Advertisement</p></div>[2]<div role=alertdialog><p>~</p></div>
        <section aria-label="Related articles"><p>~</p></section><div><h3>Share this:</h3>{MENU}</div></article>""",
    "box around a form": f"{TAB}<article>{H1}[4]<div><h3>Stay in touch</h3><p>~</p><form><input></form></div>",
    "no article": f"{TAB}<form><p>~</p><p>~</p></form><div class=global-footer><p>~</p><p>~</p></div>",
    "notices": f"{TAB}{H1}[3]<hr><p>© 2020 The Daily. All rights reserved.</p><p>We use cookies to count visits.</p>",
}


def render_template(template):
    """Expand a page template and return its HTML and expected article text."""
    sentences = (" ".join(prose(seed, 35).split()) + "." for seed in count())
    article_blocks = []

    def expand_placeholder(match):
        if match[0] == "~":
            return next(sentences)
        texts = (
            [next(sentences) for _ in range(int(match[1]))]
            if match[1].isdigit()
            else [match[1]]
        )
        article_blocks.extend(texts)
        return (
            "".join(f"<p>{text}</p>" for text in texts)
            if match[1].isdigit()
            else match[1]
        )

    return re.sub(r"~|\[(.*?)\]", expand_placeholder, template), "\n\n".join(
        article_blocks
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return train_block_classifier(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), max_training_pages=100
    )


@pytest.mark.parametrize(
    "sketches",
    [
        WRAPPERS,
        SHORT_ARTICLES,
        CONTINUATIONS,
        HEADERS,
        CONTENT_LAYOUTS,
        BOILERPLATE_LAYOUTS,
    ],
    ids=[
        "wrappers",
        "short articles",
        "continuations",
        "headers",
        "parts of the text",
        "furniture",
    ],
)
def test_extracts_full_article_without_boilerplate(spark, trained, sketches):
    rows = [(name, *render_template(template)) for name, template in sketches.items()]
    pages_df = literal_table(spark, rows, "name string, html string, article string")
    for weights in (PRIOR_WEIGHTS, trained):
        result = extract_main_text(pages_df, weights).collect()
        assert {row.name: row.text for row in result} == {
            row.name: row.article for row in result
        }


TAGS = "h1 h2 p div form article main header section li blockquote".split()
TAGS_WITH_ATTRIBUTES = [
    "<div class=x-widget>",
    "<section id=search>",
    "<h2 id=search>",
    "<div class=page-header>",
    "<a href=x>",
]
TEXTS = [
    TITLE,
    "Search",
    "Comments",
    "Advertisement",
    "© 2020",
    "It rains.",
    "The river rose in the night.",
    "”",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
                *TAGS_WITH_ATTRIBUTES,
                *TEXTS,
            ]
        )
    )
)
def test_parses_arbitrary_tag_sequences_without_losing_text(fragments):
    expected_text = "".join(fragment for fragment in fragments if fragment in TEXTS)
    for title_html in ("", TAB):
        assert (
            "".join(
                block.text for block in page_blocks(title_html + "".join(fragments))
            )
            == expected_text
        )
