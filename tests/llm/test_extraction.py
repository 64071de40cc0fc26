"""All pages, hosts and reader comments here are made up for the tests."""

import cProfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy import array

from loanbook.llm.arrays import lookup_hashes
from loanbook.llm.boilerplate import Boilerplate, Page, build_suffix_array
from loanbook.llm.extraction import extract_main_text
from loanbook.llm.host_counts import compute_host_counts
from loanbook.llm.html_blocks import parse_blocks
from loanbook.llm.page_groups import build_page_groups, unpack_pages
from loanbook.llm.staging import distribute_library
from tests.compare import frame, recorded_stages, collect_rows
from tests.llm.corpus import sort_rows, generate_text

PAGES = "page_id long, url string, html string, text string, host string"
QUOTED_TEXT = generate_text(-1, 20)
HASHES = st.sampled_from([-(2**63), -1, 0, 1, 2**40, 2**40 + 1, 2**63 - 1])


def articles(*pages):
    return Boilerplate().articles([Page(*parse_blocks(page)) for page in pages])


def story(number):
    quote = [QUOTED_TEXT] if number % 5 == 0 else []
    return [
        generate_text(number, 5),
        generate_text(1000 + number, 40),
        *quote,
        generate_text(2000 + number, 30),
    ]


def make_unmarked_page(number):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    headline, *paragraphs = story(number)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"""<body><div class=c1>{generate_text(-2, 12)}</div>
        <div class=c2><h1>{headline}</h1><div>{generate_text(-10 - number % 3, 15)}</div>{body}
        <p>{generate_text(-3, 25)} Page {number}.</p></div><div class=c3>{generate_text(-4, 60)}</div>"""


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 9))
def test_suffix_array_sorts_by_prefix(symbols, depth):
    order, is_group_start = build_suffix_array(array(symbols), depth)
    prefixes = [symbols[start : start + depth] for start in order]
    assert prefixes == sorted(
        symbols[start : start + depth] for start in range(len(symbols))
    )
    assert is_group_start.tolist() == [
        a != b for a, b in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;lt; <b>b</b>c\n\t&#233;&#x41;<br>d <p>1 < 2",
            "a &lt; bc éA d\n\n1 < 2",
        ),
        (
            '<title>t</title><script>"</p>"</script><!-- <p>x --><p title="a>b">text',
            "text",
        ),
        ("<nav>m</nav><div class='top-ad'>buy</div><p>text</p><footer>f", "text"),
        (
            "<p>te<span hidden>x</span>xt<button>go</button></p><form><p>mail</p></form>",
            "text",
        ),
        (
            "<article><header><h1>T</h1></header><ul><li>a<li>b</ul></article><p>x",
            "T\n\na\n\nb",
        ),
        (
            "<header><h1>Site</h1></header><h1>T</h1><article><p>text</p></article>",
            "T\n\ntext",
        ),
        (
            "<article><p>a</p><div id=comments><article><p>a long reply</article></div>",
            "a",
        ),
        (
            "<form><div class='page has-sidebar'><main><p>text</main><aside>s</aside>",
            "text",
        ),
        ("<div><a href=/>Home</a> | <a href=/x>News</a></div><div>text</div>", "text"),
        (
            "<div><h1>T</h1><p>the story</p></div><div><p>a reply</p></div>",
            "T\n\nthe story",
        ),
        (
            "<table><tr><td>hello<td><p>the story</p><p>goes on</table>",
            "the story\n\ngoes on",
        ),
        (
            "<div><section><h1>T</h1><p>a</section><section><p>b</section></div>c",
            "T\n\na\n\nb",
        ),
    ],
)
def test_extracts_single_page_using_markup(page, text):
    assert articles(page) == [text]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <!-- p li h1 a article main nav script = ' x & /".split()
        )
    )
)
def test_handles_malformed_markup(tokens):
    (text,) = articles("".join(tokens))
    assert text == text.strip()


@pytest.mark.parametrize(
    "unit",
    ["<ul><li>x", '<a "', "<!--", '<p a="', "<b>x</i>", "&#" + "9" * 5000],
    ids=len,
)
def test_parsing_completes_on_pathological_markup(unit):
    (text,) = articles("<p>start</p>" + unit * (100_000 // len(unit)))
    assert text.startswith("start")


def test_preserves_text_of_duplicate_articles():
    pages = [
        f"<nav>{n}</nav><div><p>{generate_text(1, 50)}</p></div>" for n in range(8)
    ]
    assert articles(*pages) == [generate_text(1, 50)] * 8


def test_removes_unmarked_advert_inside_article():
    def make_page(number):
        headline, *paragraphs = story(number)
        advert = f"<div><p>{generate_text(-10 - number % 4, 15)}</p></div>"
        return (
            f"<article><h1>{headline}</h1>{advert}<p>{'<p>'.join(paragraphs)}</article>"
        )

    assert articles(*map(make_page, range(12))) == [
        "\n\n".join(story(n)) for n in range(12)
    ]


def test_removes_boilerplate_when_host_spans_multiple_groups(spark, as_if_large):
    long_text = generate_text(7, 30_000)
    rows = [(n, f"https://News.example/{n}", make_unmarked_page(n)) for n in range(90)]
    expected = [(n, url, "\n\n".join(story(n))) for n, url, _ in rows]
    for page_id, url, page, text in [
        (
            100,
            "http://other.example/",
            f"<div>{generate_text(-4, 60)}</div>",
            generate_text(-4, 60),
        ),
        (101, None, "<p>no host", "no host"),
        (102, "not a url", None, ""),
        (None, "http://empty.example/", "", ""),
        *[(103, "http://long.example/", "<div>" * 3000 + long_text, long_text)] * 2,
    ]:
        rows.append((page_id, url, page))
        expected.append((page_id, url, text))
    actual = extract_main_text(frame(spark, PAGES, rows), group_pages=45)
    assert sort_rows(collect_rows(actual)) == sort_rows(expected)


def extract_host_texts(spark, pages_by_host, **sizes):
    pages = [
        (f"https://{host}.example/", page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    rows = [(n, url, page) for n, (url, page) in enumerate(pages)]
    extracted_rows = collect_rows(extract_main_text(frame(spark, PAGES, rows), **sizes))
    return [text for _, _, text in sorted(extracted_rows)]


def make_article_page(number, extra_html=""):
    headline, *paragraphs = story(number)
    return f"<article><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}</p>{extra_html}</article>"


@pytest.mark.parametrize(
    "sizes",
    [{}, {"group_pages": 1}, {"group_pages": 7}, {"group_bytes": 2000}],
    ids=str,
)
def test_output_is_independent_of_group_size(spark, as_if_large, sizes):
    line = generate_text(-5, 15)
    advert = f"<div><p>{line}</p></div>"
    notice = f"<p>{line}</p>"
    duplicates = [f"<nav>{n}</nav>{make_article_page(1, advert)}" for n in range(9)]
    pages_by_host = {
        "two": [make_article_page(n, advert * (n < 2)) for n in range(20)],
        "half": [
            make_article_page(n, notice * (n < 10)) for n in [*range(20), *[19] * 9]
        ],
        "fewer": [
            make_article_page(n, notice * (n < 9)) for n in [*range(20), *[1] * 9]
        ],
        "copies": [*duplicates, make_article_page(2)],
        "copies-and-one": [*duplicates, make_article_page(2, advert)],
        "textless": ["", None, "<p>"] * 3,
    }
    expected = [
        *map(story, range(20)),
        *map(story, [*range(20), *[19] * 9]),
        *(story(n) + [line] * (n < 9) for n in [*range(20), *[1] * 9]),
        *[story(1) + [line]] * 9 + [story(2)],
        *[story(1)] * 9 + [story(2)],
        *[[]] * 9,
    ]
    assert extract_host_texts(spark, pages_by_host, **sizes) == list(
        map("\n\n".join, expected)
    )


@pytest.mark.parametrize("size", [2, 3, 4])
def test_removes_notice_repeated_on_every_page_of_small_host(size):
    pages = [
        make_article_page(n, f"<p>{generate_text(-5, 15)}</p>") for n in range(size)
    ]
    assert articles(*pages) == ["\n\n".join(story(n)) for n in range(size)]


@pytest.mark.parametrize(("headline", "added_words"), [("h1", 200), ("p", 20)])
def test_preserves_text_shared_by_article_versions(headline, added_words):
    versions = [
        [generate_text(1, 9), generate_text(2, 60), generate_text(3 + n, added_words)]
        for n in range(2)
    ]
    pages = [
        f"<article><{headline}>{a}</{headline}><p>{b}<p>{c}</article>"
        for a, b, c in versions
    ]
    assert articles(*pages) == list(map("\n\n".join, versions))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(extract_main_text(frame(spark, PAGES, []))) == []


def test_ngrams_unique_to_one_group_are_not_shuffled_as_full_hashes(spark):
    n_pages, n_words = 40, 2000
    texts = (" ".join(f"w{n}x{i}" for i in range(n_words)) for n in range(n_pages))
    rows = [(n, "", f"<p>{text}</p>", "one") for n, text in enumerate(texts)]
    distribute_library(spark)
    pages_df = frame(spark, "page_id long, url string, html string, host string", rows)
    groups = build_page_groups(pages_df, group_pages=10, group_bytes=1 << 20)
    with recorded_stages(spark) as stages:
        compute_host_counts(groups, Boilerplate())
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 3 * n_pages * n_words


def test_function_calls_per_plain_paragraph_are_bounded():
    n_paragraphs = 500
    page = "".join(f"<p>{generate_text(n, 20)}</p>" for n in range(n_paragraphs))
    with cProfile.Profile() as profile:
        articles(page)
    assert sum(entry.callcount for entry in profile.getstats()) < 55 * n_paragraphs


@given(st.text("ab \t\n\x00\x1c\x85\xa0\u200b\u2028\u3000"))
def test_collapses_whitespace_to_single_space(text):
    assert articles(f"<p>{text}</p>") == [" ".join(text.split())]


@given(
    st.lists(st.sampled_from([-1, 0, 2**57, 2**59, 2**63 - 1]), min_size=1, max_size=40)
)
def test_suffix_array_supports_64_bit_symbols(symbols):
    order, _ = build_suffix_array(array(symbols), 3)
    prefixes = [symbols[start : start + 3] for start in range(len(symbols))]
    assert [prefixes[start] for start in order] == sorted(prefixes)


@given(st.lists(HASHES), st.sets(HASHES).map(sorted))
def test_lookup_distinguishes_hashes_with_equal_low_bits(hashes, known_hashes):
    matches = zip(*lookup_hashes(array(hashes, "int64"), array(known_hashes, "int64")))
    assert sorted(matches) == [
        (n, known_hashes.index(h)) for n, h in enumerate(hashes) if h in known_hashes
    ]


def test_packed_pages_round_trip(spark):
    pages = [
        "",
        '<p>"a"\t\\n&#10;é\0<li><a>link</a>',
        "<nav></nav>",
        make_unmarked_page(1),
        "",
    ]
    distribute_library(spark)
    rows = [(n, "", page, "one") for n, page in enumerate(pages)]
    pages_df = frame(spark, "page_id long, url string, html string, host string", rows)
    group = build_page_groups(pages_df, group_pages=10, group_bytes=1 << 20).toArrow()
    expected = [Page(*parse_blocks(pages[n])) for n in group["page_id"][0].as_py()]
    assert list(unpack_pages(group["outlines"][0])) == expected
