"""Tests for template inference and text extraction on sample pages and synthetic sites."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm import queries
from spanloom.llm.html.parsing import parse
from spanloom.llm.html.slots import FilledTemplate, TokenRole, find_misplaced_keys
from spanloom.llm.html.templates import infer_templates, extract_main_text
from tests.llm.corpora import (
    collect_by_id,
    prose,
    read_rows,
    collect_rows,
    with_conflicting_columns,
)

pytestmark = pytest.mark.in_parallel

PAGES_SCHEMA = "page_id long, url string, html string"

# These layouts have no semantic names, so boilerplate can only be detected by repetition.
LAYOUTS = {
    "classes.example": (
        '<div class="k1"><h1>Daily Site</h1>{menu}</div><div class="k2">{motto}</div>'
        '<div class="k3"><h1>{title}</h1><div class="k4">{blurb}</div>{body}<p>Tell a friend.</p>'
        '</div><div class="k5"><h3>Voices</h3>{comments}</div><div class="k6">{motto} {blurb}</div>'
    ),
    "plain.example": (
        "<div>{menu}</div><div>{blurb}</div><div><h1>{title}</h1>{body}</div>"
        "<div><p>{motto}</p></div>"
    ),
    "table.example": (
        "<table><tr><td>{menu}<p>{motto}<td><h1>{title}</h1>{body}<td><p>{blurb}</table>"
        "<center>{motto}</center>"
    ),
    "divs.example": (
        '<div id="q1"><h1>{title}</h1><div id="q2">{div_body}</div></div>'
        '<div id="q3">{comments}</div><div id="q4">{motto}</div>'
    ),
    "parts.example": (
        '<div class="k8"><h1>{title}</h1><section>{lead}</section><div>{blurb}</div>'
        "<section>{rest}</section></div><div>{comments}</div>"
    ),
    "inline.example": "<div>{motto}</div><section><h1>{title}</h1>{body}{comments}</section>",
}


def make_site_page(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title = prose((seed, "title"), 5)
    blocks = [prose((seed, i), rng.randint(3, 60)) for i in range(rng.randint(2, 6))]
    blocks[0] += " " + prose((seed, "lead"), 40)
    comments = (
        f'<div class="k7"><div>{prose((seed, i, "by"), 2)}</div><p>{prose((i, seed), 70)}</div>'
        for i in range(rng.randint(0, 5))
    )
    page = layout.format(
        title=title,
        body="".join(f"<p>{block}</p>" for block in blocks),
        lead=f"<p>{blocks[0]}</p>",
        rest="".join(f"<p>{block}</p>" for block in blocks[1:]),
        div_body="".join(f"<div>{block}</div>" for block in blocks),
        menu="".join(
            f'<a href="/{word}">{word}</a> | ' for word in prose(seed, 30).split()
        ),
        motto=prose("motto", 150),
        blurb=prose((seed, "blurb"), 6),
        comments="".join(comments),
    )
    return page, "\n\n".join([title, *blocks])


def extract_single_page(page: str) -> str:
    return FilledTemplate(parse(page), {}).main_text({})


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = {}
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected[page["page_id"]] = page["url"], text, len(text)
    assert (
        collect_by_id(queries.extract_pages(spark, data_dir), "url", "text", "n_chars")
        == expected
    )


def test_templates_remove_boilerplate_without_semantic_markup(spark):
    hosts = list(LAYOUTS) * 12
    generated = {
        key: make_site_page(LAYOUTS[host], 100 + key) for key, host in enumerate(hosts)
    }
    # A third of each host's pages share one article, which must not be treated as template text.
    for key in range(len(hosts), len(hosts) * 3 // 2):
        page, text = generated[key % len(LAYOUTS)]
        generated[key] = page.replace("</a>", f"{key}</a>", 1), text
    rows = [
        (key, f"https://{(hosts * 2)[key]}/{key}", page)
        for key, (page, _) in generated.items()
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)

    templates = infer_templates(pages)
    actual = collect_by_id(extract_main_text(pages, templates), "text")
    assert actual == {key: text for key, (_, text) in generated.items()}
    assert extract_single_page(generated[0][0]) != generated[0][1]

    tokens = collect_by_id(templates, "tokens")["classes.example"]
    parents = {token["class_id"]: token["parent_class"] for token in tokens}
    assert len(parents) > 2 and list(parents.values()).count(None) == 1
    assert set(parents.values()) - {None} <= parents.keys()


def extract_same_host_pages(spark, layouts: list[str]) -> list[tuple[str, str]]:
    """Generate one page per layout on the same host and return (extracted, expected) text pairs."""
    generated = [make_site_page(layout, key) for key, layout in enumerate(layouts)]
    rows = [
        (key, f"https://mixed.example/{key}", page)
        for key, (page, _) in enumerate(generated)
    ]
    extracted = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)), "text"
    )
    return [(extracted[key], text) for key, (_, text) in enumerate(generated)]


@pytest.mark.parametrize("tag", ["div", "article"])
def test_extracts_article_from_rare_layout(spark, tag):
    common_layout = LAYOUTS["classes.example"]
    rare_layout = common_layout.replace('<div class="k3">', f'<{tag} class="k9">')
    rare_layout = rare_layout.replace("friend.</p></div>", f"friend.</p></{tag}>")
    results = extract_same_host_pages(spark, [rare_layout] * 5 + [common_layout] * 95)
    assert all(actual == expected for actual, expected in results[5:])
    for key, (actual, expected) in enumerate(results[:5]):
        boilerplate = {prose((key, "blurb"), 6), "Tell a friend."}
        assert [
            part for part in actual.split("\n\n") if part not in boilerplate
        ] == expected.split("\n\n")


def test_rare_slots_do_not_replace_or_truncate_article(spark):
    section = "<section><h1>{title}</h1>{body}</section>"
    common_layout = f'<div class="k2">{{motto}}</div><div class="k8">{section}</div>'
    long_text = prose("long", 2000)
    ending = prose("ending", 200)
    with_notice = f'{common_layout}<div class="k9"><p>{long_text}</p></div>'
    with_ending = common_layout.replace(
        section, f"{section}<section><p>{ending}</p></section>"
    )
    (actual, expected), *others = extract_same_host_pages(
        spark, [with_ending, with_notice] + [common_layout] * 38
    )
    assert all(actual == expected for actual, expected in others)
    assert actual == f"{expected}\n\n{ending}"


def test_classes_must_be_ordered_and_nested():
    template = {key: TokenRole(1, key, 10, True, False) for key in (1, 2, 3, 4)}
    template |= {key: TokenRole(2, key, 5, False, False) for key in (7, 8)}
    assert find_misplaced_keys([1, 2, 7, 8, 99, 7, 8, 3, 4], template) == set()
    assert find_misplaced_keys([4, 1, 2, 3], template) == {4}
    assert find_misplaced_keys([1, 7, 2, 8, 3, 4], template) == {8}


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain &amp; &#x41;&lt;b&gt; a < b", "plain & A<b> a < b"),
        (
            "<p>one\n <b>t</b>wo<br>three<p>four<br><br>five",
            "one two three\n\nfour\n\nfive",
        ),
        (
            '<script>"</p>"</script><!-- <p>no --><P title="a>b">yes</P><style>p{}',
            "yes",
        ),
        (
            "<nav>a</nav><footer>b</footer><div class='cookie-notice'>c</div><form>d</form>",
            "",
        ),
        (
            "<form><h1>A</h1><p>wraps the page</p><button>Go</button></form>",
            "A\n\nwraps the page",
        ),
        (
            "<article><header><h1>A</h1></header><ul><li>b<li>c</ul></article>",
            "A\n\nb\n\nc",
        ),
        (
            "<header><h1>Site</h1></header><main><p>a<p hidden>b<aside>c</aside></main>",
            "a",
        ),
        (
            "<article><p>a</p><table><tr><td>longer<td>c</table></article>",
            "a\n\nlonger\n\nc",
        ),
        ("<article class='post category-social tag-ads'><p>a</article>", "a"),
        (
            "<p>a<h2 id=related-work>B</h2><h2><span id=Side_effects>C</span></h2>",
            "a\n\nB\n\nC",
        ),
        ("<p>a<i class=share>b</i><pre>c <i class=comment># d</i></pre>", "a\n\nc # d"),
        ("<a name=top><p>a</p><ul><li>b<li><a href=/c>c</a></ul>", "a\n\nb"),
        ("a&#" + "9" * 5000, "a\ufffd"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_without_template(page, text):
    assert extract_single_page(page) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ p div a li td h1 br svg = \" ' x &# <!-- \n".split(" "))
    )
)
def test_handles_arbitrary_markup(parts):
    text = extract_single_page("".join(parts))
    assert text == text.strip()


def test_handles_edge_case_rows(spark):
    article = "<h1>One story</h1><p>on every page</p>"
    long_text = prose("long", 200_000)
    rows = [
        (1, None, "<p>no url"),
        (2, "http://a.example/", None),
        (3, "::", ""),
        (3, "::", ""),
        (None, "http://a.example/", f"<p>{long_text}"),
        *(
            (key, "//b.example", f"<nav>{key}</nav><div>{article}</div>")
            for key in range(4, 8)
        ),
    ]
    actual = collect_rows(
        extract_main_text(
            with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
        )
    )
    assert len(actual) == len(rows)
    assert {row["page_id"]: row["text"] for row in actual} == {
        **{1: "no url", 2: "", 3: "", None: long_text},
        **dict.fromkeys(range(4, 8), "One story\n\non every page"),
    }
