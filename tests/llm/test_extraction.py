"""Tests for main-text extraction. The HTML pages in this module are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings, strategies

from tallylake.llm.articles import extract_article_blocks, measure_slots
from tallylake.llm.extraction import extract_main_text, infer_wrappers
from tallylake.llm.markup import Block, tokens
from tallylake.llm.queries import page_texts
from tallylake.llm.tables import read_corpus
from tallylake.llm.wrappers import bind_slots, build_expression, generalise
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    SCHEMAS,
    collect_by_id,
    generate_text,
    create_df,
    with_clashing_columns,
)

MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"

# Page templates with placeholders for the title, article body, reader comments and a per-page advert.
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header><h1>{{title}}</h1><p>By Kim</p>"
        "</header>{body}<div class='ad-slot'>{advert}</div><section id=comments>{comments}</section></article>"
        "<aside><p>{advert}</aside></main><form><p>Sign up<input></form><footer>All rights</footer>"
    ),
    "named": (
        f"<form><div class='page has-sidebar'><div id=menu>{MENU}</div><div class=cookie-bar>We use cookies</div>"
        "<div class=post><h1>{title}</h1><div class=text>{body}</div></div><div class=comments>{comments}</div>"
        "<div class=sidebar>{advert}</div></div></form>"
    ),
    "nameless": (
        f"<div>{MENU}</div><div><p>{generate_text(90, 'notice')}</p></div><div><h1>{{title}}</h1>{{body}}"
        "<div>Tell your friends about this page</div></div><div>{comments}</div><div>{advert}</div>"
    ),
    "flat": f"<p>{{advert}}<hr><h1>{{title}}</h1>{{body}}<div>{{advert}}</div><p><a href=/>Home</a>{MENU}",
    "numbered": (
        "<div class=c1><div class=c2><p>{advert}</div><div class=c3><h1>{title}</h1></div>"
        "<div class=c4>{body}</div><div class=c5><p>{advert}</div></div><div class=cookieBar>{advert}</div>"
    ),
    "discussed": (
        "<article><h1>{title}</h1>{body}<div><h3>3 Comments</h3>{comments}</div><article><p>{advert}</article>"
    ),
    "discussed-inline": "<article><h1>{title}</h1>{body}<h2>Comments (3)</h2><p>{advert}</p>{comments}</article>",
    "table": f"<table><tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}<td>{{advert}}<tr><td>All rights</table>",
}


def extract_single_page(page: str) -> list[str]:
    return extract_article_blocks(measure_slots(build_expression(tokens(page))))


def induce_wrapper(*pages: str) -> str:
    wrapper, *expressions = (build_expression(tokens(page)) for page in pages)
    for expression in expressions:
        generalise(wrapper, expression)
    return str(wrapper)


def test_mismatches_become_optional_and_repeated_groups():
    pages = [
        "<h1>a</h1><dl><dt>b<dd>c</dl><p>d",
        "<h1>e</h1><h2>f</h2><dl><dt>g<dd>h<dt>i<dd>j</dl><p>k<p>l",
    ]
    expected = (
        "<page>[<h1>[#text] <h2>[#text]? <dl>[(<dt>[#text] <dd>[#text])+] <p>[#text]+]"
    )
    assert induce_wrapper(*pages) == induce_wrapper(*reversed(pages)) == expected


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p> a &amp; b&#233;&#x21;\n\t&lt;p&gt; </p>", ["a & bé! <p>"]),
        (
            "<P>un<B>broken<br>line<p>next <a href='x>y'>link</a> here",
            ["unbroken line", "next link here"],
        ),
        ("one<br>line<br> <br>another", ["one line", "another"]),
        ("<script>x='</p>'</script><!-- <p>no --><style>p{}</style>1 < 2", ["1 < 2"]),
        (
            "<article><p>same<p>same<ul><li>one<li>two</ul><p hidden>no</p>tail",
            ["same", "same", "one", "two", "tail"],
        ),
        (
            "<article><p>text <span class=ad>buy <span>it</span></span><button>Go</button>goes on",
            ["text goes on"],
        ),
        (
            f"<article><p><a href=x>only a link</a><p>text</p><div><h3>More</h3>{MENU}</div>",
            ["only a link", "text"],
        ),
        (f"<nav>{MENU}</nav><footer>All rights</footer>", []),
        ("<div>" * 5000 + "deep<nav>menu</nav><p>deeper", ["deep", "deeper"]),
        ("<p>&#" + "9" * 5000 + "; cut <a href='", ["� cut"]),
        (
            "<article><p>one<h2 id=related-work>Related work</h2><p>two",
            ["one", "Related work", "two"],
        ),
        (
            "<article><p>Run:<pre>x = 1 <span class=hljs-comment># why</span></pre>",
            ["Run:", "x = 1 # why"],
        ),
        (
            "<article><h1>Comments</h1><p>How to write them",
            ["Comments", "How to write them"],
        ),
    ],
    ids=range(13),
)
def test_extracts_blocks_from_single_page(page, blocks):
    assert extract_single_page(page) == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from(
            "<p> </p> <div> </div> <li> <ul> <h1> <td> <nav> <a> < & x y".split()
        )
    )
)
def test_build_expression_preserves_all_blocks_in_malformed_html(fragments):
    page_tokens = tokens("".join(fragments))
    slot_blocks = sorted(
        block for slot in build_expression(page_tokens).slots() for block in slot.blocks
    )
    assert slot_blocks == [token for token in page_tokens if isinstance(token, Block)]
    assert set(extract_single_page("".join(fragments))) <= {
        block.text for block in slot_blocks
    }


def test_extracts_exact_article_text_from_every_layout(spark):
    pages, expected = [], {}
    for page_id in range(15 * len(LAYOUTS)):
        host, layout = list(LAYOUTS.items())[page_id % len(LAYOUTS)]
        title, *paragraphs = (
            generate_text(4 + 9 * i, (page_id, i)) for i in range(2 + page_id % 5)
        )
        comments = "".join(
            f"<div><h4>Reader {i}</h4><p>{generate_text(25, (i, page_id))}</div>"
            for i in range(page_id % 6)
        )
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        page = layout.format(
            title=title, body=body, comments=comments, advert=generate_text(8, -page_id)
        )
        pages.append((page_id, f"https://{host}.example.org/{page_id}", page))
        expected[page_id] = "\n\n".join([title, *paragraphs])
    assert (
        collect_by_id(
            extract_main_text(create_df(spark, pages, SCHEMAS["pages"])),
            "text",
            "page_id",
        )
        == expected
    )


def test_infers_one_wrapper_per_host_from_all_page_structures(spark):
    def build_page(page_id: int) -> str:
        return f"<h1>{page_id}</h1>" + "".join(
            f"<p class={'abcdefgh'[bit]}>x" for bit in range(8) if page_id >> bit & 1
        )

    pages_df = create_df(
        spark,
        [
            (page_id, "//Hot.example.org:80/", build_page(page_id))
            for page_id in range(256)
        ],
        SCHEMAS["pages"],
    )
    (wrapper,) = infer_wrappers(pages_df).collect()
    assert wrapper.host == "hot.example.org" and wrapper.expression.startswith(
        "<page>[<h1>[#text] <p."
    )
    assert (
        wrapper.slots[0].pages == 256
        and sum(slot.pages for slot in wrapper.slots[1:]) == 8 * 128
    )


def test_learns_boilerplate_from_large_pages_and_subsequent_layouts(spark):
    navigation = (
        "<nav>" + "".join(f"<p class=entry{i}>x" for i in range(1_100)) + "</nav>"
    )
    large_layout = (
        navigation
        + "<div class=story><h1>{}</h1><p>{}</p><div>Tell your friends</div></div>"
    )
    small_layout = "<section><h1>{}</h1><p>{}</p><div>Print this page</div></section>"
    articles = {
        page_id: (generate_text(4, (page_id, 0)), generate_text(30, (page_id, 1)))
        for page_id in range(7)
    }
    pages = [
        (
            page_id,
            "//a.example.org",
            (large_layout if page_id < 4 else small_layout).format(*texts),
        )
        for page_id, texts in articles.items()
    ]
    actual = collect_by_id(
        extract_main_text(create_df(spark, pages, SCHEMAS["pages"])), "text", "page_id"
    )
    assert actual == {
        page_id: "\n\n".join(texts) for page_id, texts in articles.items()
    }


def test_per_page_element_ids_do_not_add_wrapper_slots_or_exclude_pages(spark):
    layout = "<article><h1>Title {0}</h1><p id=post{0}>Text {0}</p><div>Tell your friends</div></article>"
    pages_df = create_df(
        spark,
        [
            (page_id, "//a.example.org", layout.format(page_id))
            for page_id in range(1_200)
        ],
        SCHEMAS["pages"],
    )
    wrappers_df = infer_wrappers(pages_df)
    assert [slot.pages for slot in wrappers_df.first().slots] == [1_200, 1_200]
    actual = collect_by_id(extract_main_text(pages_df, wrappers_df), "text", "page_id")
    assert actual == {
        page_id: f"Title {page_id}\n\nText {page_id}" for page_id in range(1_200)
    }


def test_preserves_page_specific_text_in_boilerplate_slot():
    def parse_page(page_id: int, footer: str):
        expression = build_expression(
            tokens(f"<article><p>Text {page_id}</p><div>{footer}</div>")
        )
        return expression, measure_slots(expression)

    wrapper, *others = (
        parse_page(page_id, "Tell your friends")[0] for page_id in range(4)
    )
    for other in others:
        generalise(wrapper, other)
    for footer, blocks in {
        "Tell your friends": ["Text 9"],
        "A correction": ["Text 9", "A correction"],
    }.items():
        expression, measured_slots = parse_page(9, footer)
        bind_slots(expression, wrapper)
        assert extract_article_blocks(measured_slots) == blocks


def test_page_texts_matches_article_element_content(spark, data_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = read_corpus(spark, data_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article_text(page.html),
            len(extract_article_text(page.html)),
        )
        for page in pages
    ]
    assert collect_tuples(page_texts(spark, data_dir)) == sorted(expected)


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(5, seed) for seed in range(20_000)]
    url = "http://a.example.org/"
    pages = [
        (1, url, None),
        (2, None, "<p>😀 one"),
        (None, "no url", ""),
        *[(3, url, "<h1>Copy</h1><p>two")] * 4,
    ]
    pages_df = create_df(
        spark,
        [*pages, (4, "http://b.example.org", "<p>".join(paragraphs))],
        SCHEMAS["pages"],
    )
    expected_texts = [
        (None, ""),
        (1, ""),
        (2, "😀 one"),
        *[(3, "Copy\n\ntwo")] * 4,
        (4, "\n\n".join(paragraphs)),
    ]
    actual = collect_tuples(
        extract_main_text(with_clashing_columns(pages_df)),
        "page_id",
        "text",
        "n_chars",
        "host",
    )
    assert actual == [
        (page_id, text, len(text), "mine") for page_id, text in expected_texts
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], SCHEMAS["pages"])).isEmpty()
