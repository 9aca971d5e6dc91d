"""Tests for HTML parsing, line alignment and boilerplate removal by page diffing. All pages and hosts are synthetic."""

import html
import random
import re
from collections import Counter
from functools import cache
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sheetwright.llm import extract_main_text, queries
from sheetwright.llm.alignment import longest_common_subsequence
from sheetwright.llm.html_lines import read_page
from tests.helpers import (
    collect_multiset,
    create_df,
    read_table_records,
    collect_tuples,
)
from tests.llm.corpus import prose

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = "A story that is told at some length, and under more than one address."
SECTION_IDS = ["binary-search", "social-impact", "related-work"]
SECTIONS_HTML = "".join(
    f"<section id={name}><p>{name}</section>" for name in SECTION_IDS
)


def make_plain_page(*lines: str) -> str:
    """Build a page of plain divs, with no markup that distinguishes content from boilerplate."""
    return "".join(f"<div>{line}</div>" for line in lines)


def make_sentence(seed: int, n_words: int) -> str:
    return " ".join(prose(seed, n_words).split())


def collect_main_text(spark, pages: dict[str, str]) -> list[str]:
    pages_df = create_df(
        spark, [(i, *page) for i, page in enumerate(pages.items())], PAGES_SCHEMA
    )
    return [
        text
        for (text,) in collect_tuples(
            extract_main_text(pages_df).orderBy("page_id"), "text"
        )
    ]


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            "<p>a\n  b<b>c</b> &amp;amp; &#x1D518;&nbsp;&lt;p&gt;</p>",
            ["a bc &amp; 𝔘 <p>"],
        ),
        (
            "<title>t</title><script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul></div></b>five <",
            ["one", "two", "three", "four", "five <"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f",
            ["text"],
        ),
        (
            "<p class='cookie-notice'>c<p>text<div id=userComments><article><p>reply</article></div>",
            ["text"],
        ),
        (
            "<p>teaser</p><article><header><h1>Title</h1><p>by</p></header><p>text</article>",
            ["Title", "text"],
        ),
        (
            "<article><p>a <span class=ad>buy</span>b<div class=ad>buy</div><p hidden>no<p>a b",
            ["a b", "a b"],
        ),
        (
            "<body class=sidebar><div class=has-sidebar><p>text</div><div class=header>h</div>",
            ["text"],
        ),
        (
            "<form><nav>n</nav><article><p>text</p><aside>a</aside></article></form>",
            ["text"],
        ),
        ("<p>outside</p><div class=menu-layout><main><p>text</main></div>", ["text"]),
        ("<main><p>text</p></main><div><article><p>teaser</article></div>", ["text"]),
        (
            "<main><h1>Title</h1><article><p>the story</article><p>top</main>",
            ["Title", "the story"],
        ),
        (
            "<main><h1>Title</h1><p>the story</p><article><p>box</article></main>",
            ["Title", "the story", "box"],
        ),
        ("<form><div><p>text</div><footer>f</footer></form>", ["text"]),
        ("<a href=#c>Skip</a><form><article><p>text</article></form>", ["text"]),
        (
            "<a href=#c>Skip</a><div class=sidebar-right><p>text</p><div class=sidebar>s</div></div>",
            ["text"],
        ),
        ("<nav><a href=a>Home</a></nav><footer><p>f</footer>", []),
        (
            "<div class=sidebar><p>s</p><div class=widget>w</div></div><footer><p>f</footer>",
            [],
        ),
        (
            "<p>Open <span class=menu>File</span> first. <a class=share href=s>Share</a>",
            ["Open File first."],
        ),
        (
            "<div class=topnav>n</div><p>text<div role=dialog>d</div><ol class=commentlist><li>c",
            ["text"],
        ),
        (
            "<p><a href=a>Home</a> | <a href=b>About</a><p>See <a href=c>this</a>.",
            ["See this."],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        (
            "<P title='a>b' CLASS=it's>one<A HREF=/x/>two</A><p class = ad>no<nav/><i class='ad'/>3",
            ["onetwo", "3"],
        ),
        (
            "<script src='x'/>a<!-->b<SCRIPT>if (a<b) '</scripts>'</Script\n>c<style>never closed",
            ["abc"],
        ),
        ("<p>text" + "<script " * 50_000, ["text"]),
        ("<p>text<a " + "b='" * 50_000, ["text"]),
        ("<p>&#1;<p> <b>&#1;</b>", []),
        ("a<![if !IE]>b<![odd]>c", ["abc"]),
        ("<p>text" + "<a " * 50_000, ["text"]),
        ("<p>text" + "<!--" * 50_000, ["text"]),
        (
            "<h2 id=related-work>Related</h2><pre>x <span class=comment># why</span></pre>",
            ["Related", "x # why"],
        ),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_removes_boilerplate_identified_by_markup(markup, lines):
    assert [
        line.text for line in read_page(markup).lines if not line.is_presumed_furniture
    ] == lines


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        (
            f"<div><p>{ARTICLE_TEXT}</div><article><p>Teaser</article>",
            [ARTICLE_TEXT, "Teaser"],
        ),
        (
            f"<div><p>{ARTICLE_TEXT}</div>"
            + "<article><h1>One more teaser</article>" * 9,
            [ARTICLE_TEXT, *["One more teaser"] * 9],
        ),
        (
            f"<h1>Title</h1><article class='post comments-open'><p>{ARTICLE_TEXT}</article>",
            ["Title", ARTICLE_TEXT],
        ),
        (
            f"<p>Site<h1>Title</h1><div class='post comments-open'><p>{ARTICLE_TEXT}</div>",
            ["Site", "Title", ARTICLE_TEXT],
        ),
        (
            f"<div class=top-menu>Site</div><div class=search-hit>{ARTICLE_TEXT}</div><p class=site-footer>Imprint",
            [ARTICLE_TEXT],
        ),
        (
            f"<h1>Title</h1><div class='post sponsored'><p>{ARTICLE_TEXT}</div><div class='wide ad'>buy",
            ["Title", ARTICLE_TEXT],
        ),
        (
            f"<div class=comments-open><p>{ARTICLE_TEXT}</div><div class=comment-list><p>{ARTICLE_TEXT} Indeed.</div>",
            [ARTICLE_TEXT],
        ),
        (
            f"<article class=comments-open><p>{ARTICLE_TEXT}</article><p>{ARTICLE_TEXT} Indeed.",
            [ARTICLE_TEXT, f"{ARTICLE_TEXT} Indeed."],
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<section class=search><p>Seek.</section><div class=ad-slot>buy",
            [ARTICLE_TEXT, "Seek."],
        ),
        (
            f"<div class='cookie-banner open'>{ARTICLE_TEXT}</div><div class='ad banner'>{ARTICLE_TEXT}</div><p>text",
            ["text"],
        ),
        (
            f"<div class='widget Blog'>{ARTICLE_TEXT}</div><div class='widget Profile'>About me</div>",
            [ARTICLE_TEXT],
        ),
        (f"<article><h1>Title</h1>{SECTIONS_HTML}</article>", ["Title", *SECTION_IDS]),
        (
            f"<div><p>{ARTICLE_TEXT}</p>{SECTIONS_HTML}</div>",
            [ARTICLE_TEXT, *SECTION_IDS],
        ),
        (
            f"<main><p>{ARTICLE_TEXT}<div id=cookies><p>Bake.</div><p class=social-impact>More.",
            [ARTICLE_TEXT, "Bake.", "More."],
        ),
        (
            "<article><header><h1>T</h1><p>By A. Writer<p>The lead.</header><p>text",
            ["T", "The lead.", "text"],
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<article><p>First!</article><article><p>I agree.</article></article>",
            [ARTICLE_TEXT],
        ),
        (
            f"<article><p>text<section id=comments><p>{ARTICLE_TEXT}</section></article>",
            ["text"],
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<p class=ad-hoc>One.<blockquote class=expert-comment>Two.",
            [ARTICLE_TEXT, "One.", "Two."],
        ),
        (
            f"<p>{ARTICLE_TEXT}<div id=related-work><h2>Related work</h2><p>More.</div>",
            [ARTICLE_TEXT, "Related work", "More."],
        ),
        (
            "<section><header><h1>Title</h1><p>The lead.</header><p>text</section>",
            ["Title", "The lead.", "text"],
        ),
        (
            f"<p>{ARTICLE_TEXT}<p>Use <code><span class=hljs-comment># this</span></code>",
            [ARTICLE_TEXT, "Use # this"],
        ),
        (
            "<article><p>text<p class=share-price>" + "." * 100_000 + "x",
            ["text", "." * 100_000 + "x"],
        ),
        (
            f"<article><h1>Live</h1><article><p>{ARTICLE_TEXT}</article><article><p>Over.</article>",
            ["Live", ARTICLE_TEXT, "Over."],
        ),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_keeps_main_content_despite_teasers_and_misleading_class_names(markup, lines):
    assert [
        line.text for line in read_page(markup).lines if not line.is_presumed_furniture
    ] == lines


@pytest.mark.parametrize(
    ("element", "stays_amid", "stays_below"),
    [
        ("<div class=expert-comment><p>It holds.</div>", True, False),
        (
            "<section class=public-comment-period><p>It ends in May.</section>",
            True,
            False,
        ),
        (
            "<section class=ad-hoc-networks><p>Ad hoc networks need no mast.</section>",
            True,
            True,
        ),
        ("<div class=sponsorBank><p>The sponsor bank pays.</div>", True, True),
        ("<div class=ad-slot><p>Buy it now.</div>", False, False),
        ("<div class=ad-banner><p>This ad banner is for sale.</div>", False, False),
        ("<div class=comment><p>I agree.</div>", False, False),
        (
            "<div class=comment-links><p><a href=x>Have your say.</a></div>",
            False,
            False,
        ),
    ],
)
def test_article_context_disambiguates_ad_and_comment_class_names(
    element, stays_amid, stays_below
):
    text = re.sub("<.*?>", "", element)
    mid_body_html = f"<article><p>{ARTICLE_TEXT}{element}<p>{ARTICLE_TEXT}"
    after_body_html = f"<article><p>{ARTICLE_TEXT}{element}<p>Replies are closed."
    assert [line.text for line in read_page(mid_body_html).lines] == [
        ARTICLE_TEXT,
        *[text] * stays_amid,
        ARTICLE_TEXT,
    ]
    assert [line.text for line in read_page(after_body_html).lines] == [
        ARTICLE_TEXT,
        *[text] * stays_below,
        "Replies are closed.",
    ]


def test_ambiguous_class_name_is_treated_as_ad_when_shared_with_neighbour(spark):
    template = "<article><p>{0}<div class={1}-{2}><p>This {1} {2} is number {3}.</div></article>"
    class_name_parts = [
        ("ad", "hoc"),
        ("sponsored", "content"),
        ("sponsored", "content"),
    ]
    urls = ["a.example/a", "a.example/b1", "a.example/b2"]
    pages = {
        url: template.format(prose(i, 30), *parts, i)
        for i, (url, parts) in enumerate(zip(urls, class_name_parts))
    }
    expected = [
        f"{make_sentence(0, 30)}\nThis ad hoc is number 0.",
        make_sentence(1, 30),
        make_sentence(2, 30),
    ]
    assert collect_main_text(spark, pages) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- [ ]] & &# ; = ' p a li article script CDATA x".split()
            + [" "]
        )
    )
)
def test_read_page_handles_malformed_html(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text, *_ in read_page("".join(fragments)).lines
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = longest_common_subsequence(np.array(left), np.array(right)).tolist()
    right_iter = iter(right)
    assert positions == sorted(set(positions))
    assert all(left[position] in right_iter for position in positions)
    assert len(positions) == lcs_length(0, 0)


def test_removes_lines_shared_with_nearest_page_on_same_host(spark):
    pages = {
        "https://a.example/news/1": make_plain_page(
            "News", "first", "Imprint", "Shop", "Imprint"
        ),
        "https://a.example/shop/1?x=/news/": make_plain_page("Shop", "third", "Basket"),
        "http://A.example/news/2": make_plain_page(
            "News", "second", "Basket", "Imprint"
        ),
        "https://a.example/shop/2": make_plain_page("Shop", "fourth", "Basket"),
        "https://b.example/news/3": make_plain_page("News", "alone", "Imprint"),
    }
    expected = [
        "first\nShop\nImprint",
        "third",
        "second\nBasket",
        "fourth",
        "News\nalone\nImprint",
    ]
    assert collect_main_text(spark, pages) == expected


def test_keeps_article_text_duplicated_or_quoted_by_neighbour(spark):
    article_html = make_plain_page("Menu", "story")
    licensed_template = (
        "<article><p>{}</p><p>Licensed freely.</p><div>Print</div></article>"
    )
    pages = {
        "a.example/1": make_plain_page("Menu", "other"),
        "a.example/2": article_html,
        "a.example/2/": article_html,
    }
    pages |= {"a.example/2/amp": article_html} | {
        f"b.example/{x}": licensed_template.format(x * 20) for x in "xy"
    }
    assert collect_main_text(spark, pages) == [
        "other",
        *["story"] * 3,
        *(x * 20 + "\nLicensed freely." for x in "xy"),
    ]


def test_near_duplicates_keep_article_and_template_only_page_is_empty(spark):
    article_text = "A story that is told under three addresses."
    pages = {
        f"a.example/2?from={i}": make_plain_page("Menu", article_text, f"#{i}", "End")
        for i in range(3)
    }
    pages |= {
        "a.example/1": make_plain_page("Menu", "other", "End"),
        "a.example/3": make_plain_page("Menu", "End"),
    }
    assert collect_main_text(spark, pages) == [
        *(f"{article_text}\n#{i}" for i in range(3)),
        "other",
        "",
    ]


def test_url_variants_keep_article_with_or_without_other_pages(spark):
    pages, expected = {}, []
    for n_variants in (2, 5, 9, 1000):
        for host in (f"alone{n_variants}.example", f"among{n_variants}.example"):
            variants = [[ARTICLE_TEXT, f"Viewed {i} times"] for i in range(n_variants)]
            pages |= {
                f"{host}/b?from={i}": make_plain_page("Menu", *lines, "End")
                for i, lines in enumerate(variants)
            }
            expected += [
                "\n".join(lines if "among" in host else ["Menu", *lines, "End"])
                for lines in variants
            ]
        pages[f"{host}/c"] = make_plain_page("Menu", "Another story.", "End")
        expected.append("Another story.")
    assert collect_main_text(spark, pages) == expected


def test_pages_differing_only_in_comments_are_near_duplicates(spark):
    comments = [f"Reader {i} has rather a lot to say about this." for i in range(3)]
    pages = {
        "a.example/1": make_plain_page("Menu", ARTICLE_TEXT),
        "a.example/1/all": make_plain_page("Menu", ARTICLE_TEXT, *comments),
    }
    pages["a.example/2"] = make_plain_page("Menu", "Another story.")
    assert collect_main_text(spark, pages) == [
        ARTICLE_TEXT,
        "\n".join([ARTICLE_TEXT, *comments]),
        "Another story.",
    ]


def test_breaks_neighbour_ties_by_distance_then_sort_order(spark):
    pages = {
        "a.example/1": make_plain_page("one", "Before"),
        "a.example/3": make_plain_page("three", "After"),
    }
    pages |= {
        f"a.example/2?{i}": make_plain_page("Before", ARTICLE_TEXT, str(i), "After")
        for i in range(3)
    }
    assert collect_main_text(spark, pages)[2:] == [
        f"{ARTICLE_TEXT}\n0\nAfter",
        f"{ARTICLE_TEXT}\n1\nAfter",
        f"Before\n{ARTICLE_TEXT}\n2",
    ]


def test_uses_same_host_pages_to_resolve_markup_hints_and_repeated_prose(spark):
    class_hint_template = "<article><p>{0}<div class=related-posts><p>Also read {1}</div>{2}<p>Subscribe to our newsletter</article>"
    pages = {
        f"a.example/{i}": class_hint_template.format(
            prose(i, 30), i, SECTIONS_HTML.replace("<p>", f"<p>{i} ")
        )
        for i in range(2)
    }
    expected = [
        [make_sentence(i, 30), *(f"{i} {name}" for name in SECTION_IDS)]
        for i in range(2)
    ]

    id_hint_template = "<p>{0}, told in a long line.<div id={1}>part {0}</div><div id=userComments>reply {0}</div>"
    pages |= {
        f"b.example/{i}": id_hint_template.format(i, name)
        for i, name in enumerate(SECTION_IDS)
    }
    expected += [[f"{i}, told in a long line.", f"part {i}"] for i in range(3)]

    for i in range(6):
        quoted_lines = ["As they say."] * (i < 4)
        pages[f"c.example/{i}"] = "<article><p>" + "<p>".join(
            [f"{ARTICLE_TEXT} {i}", *quoted_lines, "Thanks for reading."]
        )
        expected.append([f"{ARTICLE_TEXT} {i}", *quoted_lines])
    assert collect_main_text(spark, pages) == list(map("\n".join, expected))


def test_class_name_shared_with_neighbour_does_not_remove_prose_or_its_heading(spark):
    recipe_template = (
        "<article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{1} {0}<p class=share-price>It costs {0}."
        "<section class=related-work><h2>Related work</h2><p>See dish {0}.</section>"
        "<div class=related-posts><p><a href=x>Dish {0}b</a><p>Another dish, {0}b.</div>"
        "<div class=newsletter-box><h3>Stay in touch</h3><p>We write every week.</div><h2>Replies</h2></article>"
    )
    expected_template = (
        "Dish {0}\nIngredients\n{1} {0}\nIt costs {0}.\nRelated work\nSee dish {0}."
    )
    pages = {
        f"a.example/{i}": recipe_template.format(i, ARTICLE_TEXT) for i in range(6)
    }
    assert collect_main_text(spark, pages) == [
        expected_template.format(i, ARTICLE_TEXT) for i in range(6)
    ]


def test_separates_article_from_template_using_headlines_paths_and_same_host_pages(
    spark,
):
    pages = {}
    expected = []
    disclaimer = make_sentence(0, 200)

    def add_page(
        url: str,
        title: str | None,
        lines: list[str],
        template=("Menu",),
        has_reference_page: bool = True,
    ) -> None:
        pages[url] = (f"<h1>{title}</h1>" if title else "") + make_plain_page(
            *lines, *template
        )
        expected.append(
            "\n".join(
                filter(None, [title, *lines, *(() if has_reference_page else template)])
            )
        )

    for i in range(9):
        article_with_ad = [ARTICLE_TEXT, make_sentence(i + 1, 25)]
        add_page(f"by-headline.example/{i}", "Bridge", article_with_ad)
        add_page(f"by-path.example/story?from={i}", None, article_with_ad)
        add_page(
            f"by-both.example/story?from={i}",
            "Bridge",
            article_with_ad,
            has_reference_page=False,
        )
        add_page(
            f"by-query.example/show?id={i}",
            None,
            [make_sentence(i + 1, 25)],
            ["Menu", ARTICLE_TEXT],
        )
        pages[f"one-title.example/{i}"] = "<h1>Our site</h1>" + make_plain_page(
            make_sentence(i + 1, 25), ARTICLE_TEXT
        )
        expected.append(make_sentence(i + 1, 25))
    for host in ("by-headline", "by-path"):
        add_page(
            f"{host}.example/z",
            "Tunnel" if host == "by-headline" else None,
            ["Another story."],
        )
    for i, title in enumerate(["Bridge", "Tunnel", "Ferry"]):
        add_page(
            f"heavy.example/{i}",
            title,
            [make_sentence(i + 1, 12)],
            ["Menu", disclaimer],
        )
        add_page(
            f"retitled.example/{i}",
            title,
            [disclaimer, f"Viewed {i} times"],
            has_reference_page=False,
        )
        add_page(f"serial.example/story?page={i}", "Bridge", [make_sentence(i + 1, 12)])
    assert dict(zip(pages, collect_main_text(spark, pages))) == dict(
        zip(pages, expected)
    )


def test_keeps_title_and_lead_repeated_on_index_page(spark):
    articles = [
        [title, make_sentence(i, 12), make_sentence(i + 9, 60)]
        for i, title in enumerate(["Bridge", "Tunnel", "Ferry"])
    ]
    pages = {
        f"a.example/news/{title}": f"Menu<h1>{title}</h1>{make_plain_page(*paragraphs)}"
        for title, *paragraphs in articles
    }
    pages["a.example/news/"] = "Menu" + "".join(
        f"<h2>{title}</h2><p>{lead}" for title, lead, _ in articles
    )
    assert collect_main_text(spark, pages)[:3] == list(map("\n".join, articles))


def diff_pages_sequentially(pages: dict[str, list[str]]) -> dict[str, list[str]]:
    """Remove boilerplate from one host's pages, keyed by URL, in pure Python. Uppercase lines are headlines.

    Lines must be distinct and in the same relative order on every page, so that the alignment is unique.
    """
    paths = {}
    for path, url in sorted(
        ("/" + url.partition("?")[0].partition("/")[2], url) for url in pages
    ):
        paths.setdefault(tuple(pages[url]), path)
    headlines = {page: tuple(filter(str.isupper, page)) for page in paths}
    n_headlines = len(set(headlines.values()))
    line_counts = Counter(
        line for line, _ in {(line, headlines[page]) for page in paths for line in page}
    )
    template_lines = {
        line for line, n in line_counts.items() if n >= 3 and 5 * n >= 4 * n_headlines
    }

    def get_article_key(page: tuple) -> object:
        if headlines[page] and n_headlines > 1:
            return headlines[page]
        return (
            paths[page] if headlines[page] or len(set(paths.values())) > 1 else object()
        )

    def get_prose_lines(page) -> list[str]:
        return [line for line in page if len(line) >= 40]

    def compute_weights(left, right) -> list[int]:
        return [
            sum(len(line) ** 2 for line in lines)
            for lines in (set(left) & set(right), left, right)
        ]

    def are_near_duplicates(left: tuple, right: tuple) -> bool:
        shared_weight, *page_weights = compute_weights(
            get_prose_lines(left), get_prose_lines(right)
        )
        if (
            get_article_key(left) == get_article_key(right)
            and shared_weight
            and 10 * shared_weight >= min(page_weights)
        ):
            return True
        stripped_pages = [
            [line for line in page if line not in template_lines]
            for page in (left, right)
        ]
        left, right = (
            stripped_pages
            if all(map(get_prose_lines, stripped_pages))
            else (left, right)
        )
        shared_weight, *page_weights = compute_weights(left, right)
        return 4 * shared_weight > 3 * (
            min(page_weights)
            if max(left, key=len) == max(right, key=len)
            else max(page_weights)
        )

    def remove_boilerplate(index: int, current_page: tuple) -> list[str]:
        prev_index, next_index = index - 1, index + 1
        while prev_index >= 0 and are_near_duplicates(
            sorted_pages[prev_index], sorted_pages[prev_index + 1]
        ):
            prev_index -= 1
        while next_index < len(sorted_pages) and are_near_duplicates(
            sorted_pages[next_index], sorted_pages[next_index - 1]
        ):
            next_index += 1
        neighbour_indices = sorted(
            (j for j in (prev_index, next_index) if 0 <= j < len(sorted_pages)),
            key=lambda i: abs(i - index),
        )
        common_prefixes = {
            sorted_pages[i]: commonprefix([paths[sorted_pages[i]], paths[current_page]])
            for i in neighbour_indices
            if not are_near_duplicates(current_page, sorted_pages[i])
        }
        if not common_prefixes:
            return list(current_page)
        reference_page, *other_pages = sorted(
            common_prefixes, key=lambda page: -len(common_prefixes[page])
        )
        lines_to_remove = set(reference_page) - set(
            headlines[current_page]
            if get_article_key(current_page) == get_article_key(reference_page)
            else ()
        )
        if (
            other_pages
            and common_prefixes[other_pages[0]].count("/")
            == common_prefixes[reference_page].count("/")
            and set(other_pages[0]) & set(current_page)
        ):
            lines_to_remove -= {
                *headlines[current_page],
                *get_prose_lines(current_page),
            } - set(other_pages[0])
        return [line for line in current_page if line not in lines_to_remove]

    sorted_pages = list(paths)
    return {
        url: remove_boilerplate(sorted_pages.index(tuple(lines)), tuple(lines))
        for url, lines in pages.items()
    }


def test_page_diff_matches_reference_on_random_hosts(spark):
    rng, pages, expected = random.Random(0), {}, {}
    for host in range(240):
        lengths, headlines = rng.choice(
            [[2, 3, 5, 8, 12], [5, 39, 40, 60, 150]]
        ), rng.choice(["-", "A", "-ABCD"])
        all_lines, line_indices, host_pages = (
            [letter * rng.choice(lengths) for letter in "abcdefghij"],
            {0, 1},
            {},
        )
        paths = (
            "".join(rng.choices("ab/", k=host % 4)) for _ in range(rng.randint(1, 30))
        )
        for url in sorted(f"{path}?{rng.randrange(9)}" for path in paths):
            line_indices = line_indices ^ set(
                rng.sample(range(host % 3, 10), rng.choice([0, 1, 1, 2, 5]))
            ) or {0}
            host_pages[f"h{host}.example/{url}"] = [
                *rng.choice(headlines).strip("-"),
                *(all_lines[i] for i in sorted(line_indices)),
            ]
        pages |= host_pages
        expected |= diff_pages_sequentially(host_pages)
    assert 0.2 < sum(expected[url] != pages[url] for url in pages) / len(pages) < 1
    html_pages = {
        url: re.sub("<div>([A-Z])</div>", r"<h1>\1</h1>", make_plain_page(*lines))
        for url, lines in pages.items()
    }
    assert collect_main_text(spark, html_pages) == [
        "\n".join(expected[url]) for url in pages
    ]


def test_diffs_large_host_and_long_pages_without_truncation(spark):
    bodies = [
        [f"line {i} of {page}" for i in range(20_000 if page < 2 else 1)]
        for page in range(3000)
    ]
    pages = {
        f"https://big.example/{page}": make_plain_page("Menu", *lines, "End")
        for page, lines in enumerate(bodies)
    }
    assert collect_main_text(spark, pages) == ["\n".join(lines) for lines in bodies]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    duplicate_row = (1, "a.example/1", make_plain_page("Menu", "𝔘𝔘𝔘"))
    rows = [
        duplicate_row,
        duplicate_row,
        (None, "a.example/2", make_plain_page("Menu", "yes")),
    ]
    rows += [(3, None, "<p>Menu"), (4, "a.example", None)]
    pages_df = create_df(spark, rows, PAGES_SCHEMA).withColumns(
        {name: lit(0) for name in ("text", "lines", "host", "row_key")}
    )
    assert collect_multiset(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    ) == Counter(
        [(1, "𝔘𝔘𝔘", 3), (1, "𝔘𝔘𝔘", 3), (None, "yes", 3), (3, "Menu", 4), (4, "", 0)]
    )
    assert extract_main_text(create_df(spark, [], PAGES_SCHEMA)).count() == 0


def test_assembles_text_without_reparsing_html(spark, small_dir, capsys):
    queries.page_texts(spark, small_dir).explain("formatted")
    assert not re.search(r"Python|pages\.parquet", capsys.readouterr().out)


def test_extracts_exact_article_text_from_every_page(spark, medium_dir):
    def build_expected_row(page: dict) -> tuple:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        return page["page_id"], page["url"], text, len(text)

    assert collect_multiset(queries.page_texts(spark, medium_dir)) == Counter(
        map(build_expected_row, read_table_records(medium_dir, "pages"))
    )
