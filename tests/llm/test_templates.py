"""Tests for template inference and main-text extraction on synthetic sites and pages."""

import html
import json
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycast.llm import outline, queries, templates
from tallycast.runtime import small_frame
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

SCHEMA = "url string, html string, expected string"
TERMS = corpus.prose(400, 0)

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article>{title}
        <div class="ad-slot">{advert}</div>{body}<p>Tell your friends.</p>
        <section id="comments"><article><p>{comment}</p></article></section></article></main>
        <aside>{advert}</aside><form><label>Mail</label></form><footer>{terms}</footer>""",
    "unnamed": """<div><div><ul>{menu}</ul></div><div><p>{terms}</p></div><div><p>{advert}</p></div>
        <div>{title}{body}<div>Printed on demand.</div></div></div>""",
    "opaque": """<div class=x1>{menu}</div><div class=q>{title}</div><div class=z>{advert}</div>
        <div class=k><div class=m>{body}</div><div class=w>{terms}</div></div>""",
    "tables": """<form><table><tr><td>{menu}<td>{title}{body}{body}<td>{advert}</table></form>""",
}


def make_page(layout: str, page_id: int) -> tuple[str, str, str]:
    title = corpus.prose(4, page_id)
    sizes = [3] if page_id == 1 and layout != "tables" else [50] * (2 + page_id % 4)
    paragraphs = [corpus.prose(size, 100 * page_id + n) for n, size in enumerate(sizes)]
    source = LAYOUTS[layout].format(
        menu="".join(
            f"<li><a href='/'>{word}</a>"
            for word in corpus.generate_words(5, page_id + 9)
        ),
        title=f"<h1>{title}</h1>",
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        advert=corpus.prose(15, page_id + 50),
        comment=corpus.prose(500, page_id + 70),
        terms=TERMS,
    )
    expected = " ".join([title, *paragraphs * LAYOUTS[layout].count("{body}")])
    return (
        f"https://{layout}.example/{page_id}",
        f"<html><body>{source}</body></html>",
        expected,
    )


def assert_extracted(pages, **options) -> list:
    actual = templates.extract_main_text(pages, **options).collect()
    assert len(actual) == pages.count()
    for row in actual:
        assert row.text == row.expected, row.url
    return actual


@pytest.fixture(scope="module")
def sites(spark):
    rows = [
        make_page(layout, page_id) for layout in LAYOUTS for page_id in range(1, 13)
    ]
    return small_frame(spark, [*rows, *[rows[15]] * 300], SCHEMA).repartition(3)


@pytest.mark.parametrize("broadcast_bytes", [0, templates.MAX_BROADCAST_BYTES])
def test_extracts_articles_from_every_layout(sites, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(templates, "MAX_BROADCAST_BYTES", broadcast_bytes)
    actual = assert_extracted(corpus.with_conflicting_columns(sites, "text", "classes"))
    corpus.assert_extra_columns_preserved(actual)


def test_inferred_template_removes_unmarked_boilerplate_from_new_pages(spark, sites):
    new_page = small_frame(spark, [make_page("unnamed", 40)], SCHEMA)
    assert TERMS in templates.extract_main_text(new_page).first().text
    assert_extracted(new_page, templates=templates.infer_templates(sites))


def with_single_host(rows: list[tuple]) -> list[tuple]:
    return [(f"https://large.example/{n}", *row[1:]) for n, row in enumerate(rows)]


@pytest.fixture(scope="module")
def mixed_host(spark):
    rows = [make_page("unnamed", page_id) for page_id in range(1, 13)]
    rows += [make_page("opaque", page_id) for page_id in range(1, 4)]
    rows += [make_page("semantic", page_id) for page_id in range(1, 401)]
    return small_frame(spark, with_single_host(rows), SCHEMA).repartition(3)


def test_infers_templates_for_rare_layouts_on_large_host(mixed_host):
    assert_extracted(mixed_host)


@pytest.mark.parametrize("heading", ["", "<h1>The Archive</h1>"])
def test_infers_rare_layout_without_unique_titles(spark, heading):
    rows = [make_page("semantic", page_id) for page_id in range(1, 230)]
    for url, source, expected in (
        make_page("unnamed", page_id) for page_id in range(1, 13)
    ):
        title = re.search("<h1>(.*)</h1>", source)
        rows.append(
            (url, source.replace(title[0], heading), expected[len(title[1]) + 1 :])
        )
    assert_extracted(small_frame(spark, with_single_host(rows), SCHEMA))


def test_infers_templates_for_layouts_with_shared_elements(spark):
    rows = [make_page("unnamed", page_id) for page_id in range(1, 13)]
    for url, source, expected in (
        make_page("unnamed", page_id) for page_id in range(13, 242)
    ):
        rows.append((url, source.replace(f"<p>{TERMS}</p>", ""), expected))
    footer = "<address>The archive desk.</address></div></div></body>"
    rows[:12] = [
        (u, s.replace("</div></div></body>", footer), e) for u, s, e in rows[:12]
    ]
    assert_extracted(small_frame(spark, with_single_host(rows), SCHEMA))


def test_rare_block_shared_by_different_articles_is_boilerplate(spark):
    rows = [make_page("semantic", page_id) for page_id in range(1, 101)]
    block = f"<div class=t>{TERMS}</div><section"
    rows[:4] = [
        (url, source.replace("<section", block), text) for url, source, text in rows[:4]
    ]
    assert_extracted(small_frame(spark, rows, SCHEMA))


def test_duplicate_articles_with_custom_markup_are_not_treated_as_template(spark):
    article = [corpus.prose(size, 7_000 + n) for n, size in enumerate((4, 60, 60))]
    source = "<body><div class=s><h1>{}</h1><p>{}<p>{}<p>{}</div><div class=z>{}</div></body>"
    rows = [make_page("opaque", page_id) for page_id in range(1, 101)]
    for page_id in range(3):
        texts = [*article, f"Read {page_id} times."]
        rows.append(
            (None, source.format(*texts, corpus.prose(15, page_id)), " ".join(texts))
        )
    assert_extracted(small_frame(spark, with_single_host(rows), SCHEMA))


def test_preserves_text_of_near_duplicate_articles_in_shared_layout(spark):
    articles = [
        [corpus.prose(30, 10 * page_id + n) for n in range(3)] for page_id in range(8)
    ]
    articles += [
        [corpus.prose(30, seed) for seed in (90, 91, 94 + n, 93)] for n in range(3)
    ]
    rows = []
    for tag, (title, *paragraphs) in product(("p", "div"), articles):
        body = "".join(f"<{tag}>{paragraph}</{tag}>" for paragraph in paragraphs)
        figure = "<figure></figure>" * (len(paragraphs) == 3)
        source = f"<article><h1>{title}</h1>{body}{figure}</article>"
        rows.append((f"//{tag}.example", source, " ".join([title, *paragraphs])))
    assert_extracted(small_frame(spark, rows, SCHEMA))


@pytest.mark.parametrize("broadcast_bytes", [0, templates.MAX_BROADCAST_BYTES])
def test_large_templates_apply_to_known_and_new_pages(
    spark, mixed_host, monkeypatch, broadcast_bytes
):
    small_host = small_frame(
        spark, [make_page("unnamed", page_id) for page_id in range(1, 13)], SCHEMA
    )
    known_pages = mixed_host.union(small_host)
    expected = sorted(templates.infer_templates(known_pages).collect())
    monkeypatch.setattr(templates, "MAX_HOST_TOKENS", 50)
    monkeypatch.setattr(templates, "MAX_BROADCAST_BYTES", broadcast_bytes)
    templates_df = templates.infer_templates(known_pages)
    assert sorted(templates_df.collect()) == expected
    new_rows = with_single_host(
        [*[make_page("unnamed", 40)] * 2, (None, "plain", "plain"), (None, None, "")]
    )
    assert_extracted(
        known_pages.union(small_frame(spark, new_rows, SCHEMA)), templates=templates_df
    )


def test_page_joins_only_its_own_template_on_host_with_many_layouts(spark):
    rows = []
    for css_class in map("".join, product("klmnopqr", repeat=2)):
        for url, source, expected in (
            make_page("unnamed", page_id) for page_id in range(1, 5)
        ):
            rows.append(
                (url, source.replace("<div>", f"<div class={css_class}>", 1), expected)
            )
    pages = small_frame(spark, with_single_host(rows), SCHEMA)
    templates_df = templates.infer_templates(pages)
    assert (
        sum(len(row.tokens) for row in templates_df.collect())
        > templates.MAX_HOST_TOKENS
    )
    extended_df = corpus.with_conflicting_columns(pages, "page", "layout")
    corpus.assert_extra_columns_preserved(
        assert_extracted(extended_df, templates=templates_df)
    )
    joined_df = templates._with_classes(
        templates._build_outlines(pages), templates_df, "sequence", "page"
    )
    for row in joined_df.collect():
        template_tokens = {
            token for group in json.loads(row.classes) for token in group["tokens"]
        }
        assert template_tokens <= set(row.sequence)


def make_page_with_comments(
    page_id: int, record_html: str, in_article: bool, is_content: bool
) -> tuple[str, str, str]:
    """Build a page with a short article followed by ``page_id % 4`` much longer records."""
    article = [
        corpus.prose(size, 10 * page_id + n) for n, size in enumerate((4, 30, 30))
    ]
    fields = [
        (f"by {page_id}-{n}", corpus.prose(200, 99 * page_id + n))
        for n in range(page_id % 4)
    ]
    records = "".join(record_html.format(*texts) for texts in fields)
    suffix = f"{records}</div>" if in_article else f"</div><div class=w>{records}</div>"
    source = "<div class=k><div class=m><h1>{}</h1><p>{}<p>{}</p>{}</div>".format(
        *article, suffix
    )
    expected = " ".join(
        [*article, *(text for texts in fields * is_content for text in texts)]
    )
    return f"https://talk.example/{page_id}", source, expected


@pytest.mark.parametrize(
    ("record", "inside", "belongs"),
    [
        ("<div class=r><div class=u>{}</div><p>{}</p></div>", False, False),
        ("<li class=r><b>{}</b><p>{}</p></li>", False, False),
        ("<div class=r><h4>{}</h4><div class=t>{}</div></div>", False, False),
        ("<div class=r><h2>{}</h2><p>{}</p></div>", True, True),
        ("<div class=r><div class=u>{}</div><p>{}</p></div>", True, True),
    ],
)
def test_removes_unlabelled_comments_and_keeps_article_sections(
    spark, record, inside, belongs
):
    rows = [
        make_page_with_comments(page_id, record, inside, belongs)
        for page_id in range(1, 13)
    ]
    assert_extracted(small_frame(spark, rows, SCHEMA))


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    rows = [make_page("unnamed", page_id) for page_id in range(1, 9)]
    outlines = [outline.parse(source) for _, source, _ in rows]
    singleton_tokens = [
        t for t in outlines[0].tokens if all(o.tokens.count(t) == 1 for o in outlines)
    ]
    classes = templates.infer_templates(small_frame(spark, rows, SCHEMA)).collect()
    (root,) = [row for row in classes if row.parent is None]
    assert (root.host, root.support, root.tokens) == (
        "unnamed.example",
        8,
        singleton_tokens,
    )
    child_tags = [
        outlines[0].elements[row.tokens[0]].tag
        for row in classes
        if row.parent == root.vector
    ]
    assert sorted(child_tags) == ["li", "p"]


def test_unordered_and_crossing_classes_are_invalid():
    class_by_token = {1: 10, 2: 10, 3: 30, 4: 30, 5: 50, 6: 50, 7: 70, 8: 70}
    nested = templates.nest_classes(
        [1, 3, 4, 0, 3, 4, 5, 6, 6, 5, 7, 2, 8], class_by_token
    )
    assert nested == [(10, [1, 2], None), (30, [3, 4], 10)]


@given(st.lists(st.integers(0, 8)))
def test_nested_class_is_never_its_own_parent(sequence):
    nested = templates.nest_classes(sequence, {token: token // 3 for token in range(8)})
    assert all(parent != class_id for class_id, _, parent in nested)


def test_handles_malformed_html_and_edge_case_rows(spark):
    long_text = corpus.prose(150_000, 1)
    cases = {
        None: "",
        "": "",
        "plain 1 < 2 text": "plain 1 < 2 text",
        "<nav>only a menu</nav>": "",
        "<P>a&amp;lt;&#x1F642;&eacute; \n b<B>old</B><br>c<!-- <p>no --><p>d": "a&lt;🙂é bold c d",
        "<title>t</title><script>a='</p>'</script><p title='a>b'>x</p></div><style>p{}": "x",
        "<p>seen<span hidden>unseen</span></p><p>cut off<a href='": "seen cut off",
        f"<p>&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
        "<div>" * 5_000 + "deep": "deep",
        f"<article><p>{long_text}</p><p>end</p></article>": f"{long_text} end",
    }
    rows = [
        (url, *case)
        for case in cases.items()
        for url in (None, "no host", "//odd.example")
    ]
    syndicated = "<article><p>The same story.</p></article><footer>Issue {}</footer>"
    rows += [
        ("//same.example", syndicated.format(n), "The same story.") for n in range(5)
    ]
    assert_extracted(small_frame(spark, rows, SCHEMA))


def test_page_texts_query_returns_article_text(spark, corpus_dir, table_of):
    expected = []
    for row in table_of("pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(rows_of(queries.page_texts(spark, corpus_dir)), expected)
