"""Extracts the main text of web pages by inferring host templates from token equivalence classes.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages". Tokens that occur
equally often on every page of a host form an equivalence class. Classes that are large, frequent,
ordered and properly nested make up the template. Their text tokens are boilerplate, and the gaps
between their tokens are slots. The article is the slot that contains the prose.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    inline_outer,
    lower,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallycast.llm import frames, outline
from tallycast.llm.frames import stage, sanitize_text
from tallycast.llm.outline import Block, Element, Outline

MAX_BROADCAST_BYTES = 16 << 20

# Templates with more tokens are joined to their pages per layout. The results are the same.
MAX_HOST_TOKENS = 1_000

_ROW_OVERHEAD_BYTES = 64

# Fractions of an element's prose needed, respectively, to select one child as the article, to stop
# descending into its children, and to accept an ``article`` element that has no title.
_DOMINANT_SHARE = 0.55
_OWN_SHARE = 0.1
_ARTICLE_SHARE = 0.25

# Weight of a slot's mean prose length across the host, relative to its length on the current page.
_HOST_WEIGHT = 3

_MAX_BYLINE_CHARS = 80

_PAGE_TOKENS_SCHEMA = (
    "sequence array<long>, tokens array<struct<token:long,times:int,prose:long>>, "
    "headings array<long>, passages array<long>"
)
_PLACEMENT_SCHEMA = "array<struct<vector:long,tokens:array<long>,parent:long,parent_pages:long,holds:long>>"


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for including an equivalence class in a template.

    A class must occur on ``min_pages`` distinct pages, and be consistently ordered and properly
    nested in its layout on ``min_valid`` of those, regardless of the host's total page count. If
    it appears with the same content on all its pages, it may be a duplicated article, so it must
    also occur on ``min_share`` of its parent class's pages.
    """

    min_pages: int = 3
    min_share: float = 0.05
    min_valid: float = 0.9


DEFAULT_TEMPLATE_THRESHOLDS = TemplateThresholds()


def infer_templates(
    pages: DataFrame, thresholds: TemplateThresholds = DEFAULT_TEMPLATE_THRESHOLDS
) -> DataFrame:
    """Infer templates from the ``url`` and ``html`` of all pages, with one row per valid class.

    Returns ``host``, ``vector`` (a hash of the occurrence vector), ``support`` (page count),
    ``tokens`` in page order, ``parent`` (the enclosing class) and ``slots``: for each element, its
    mean ``prose`` length in characters and whether it ``repeats`` within a page. Duplicate pages
    are counted once, and pages without a host are ignored.
    """

    def build_templates() -> DataFrame:
        outlines = stage(_build_outlines(pages))
        classes = stage(_find_frequent_classes(outlines, thresholds))
        return _filter_valid_classes(outlines, classes, thresholds)

    return frames.stage_result(pages.sparkSession, build_templates)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add or replace ``text`` with the article extracted from each row's full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with single spaces. ``templates`` defaults to those inferred from ``pages``. If a page's host is
    unknown or has no template, only its own markup and prose are used. Null HTML and pages without
    an article yield an empty string. All rows and columns are preserved.
    """
    if templates is None:
        templates = infer_templates(pages)
    rows = pages.select(
        frames.row_struct(),
        _extract_host().alias("host"),
        xxhash64("html").alias("page"),
    )
    classes = templates.select("host", "vector", "tokens", "slots")
    sequence = frames.make_text_udf(_tokenize_pages, "array<long>")("row.html")
    rows_with_classes = _with_classes(rows, classes, sequence, "row.url")
    main_text_udf = _make_page_udf(_extract_page_text, _Template.of, "string")
    return frames.unwrap_rows(
        rows_with_classes, text=main_text_udf(sanitize_text("row.html"), "classes")
    )


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract(sanitize_text("url"), host_pattern, 1))


def _tokenize_pages(sources: pa.Array) -> pa.Array:
    sequences = [outline.parse(source).tokens for source in sources.to_pylist()]
    return pa.array(sequences, pa.list_(pa.int64()))


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Return each distinct page's token ``sequence``, with per-token counts in ``tokens``.

    ``headings`` and ``passages`` fingerprint the page's content. On pages with a title, short lines
    such as dates and counters are excluded from ``passages``.
    """
    result_type = frames.arrow_type(_PAGE_TOKENS_SCHEMA)

    def tokenize_page(source: str) -> tuple[list, list, list, list]:
        page = outline.parse(source)
        content = page.content
        prose_chars = outline.prose_by_element(content)
        is_untitled = all(block.element.tag != "h1" for block in content)
        return (
            page.tokens,
            [
                (token, n, prose_chars[token])
                for token, n in Counter(page.tokens).items()
            ],
            [block.token for block in content if block.element.tag in outline.HEADINGS],
            [
                block.token
                for block in content
                if is_untitled or block.prose > _MAX_BYLINE_CHARS
            ],
        )

    def tokenize_batch(sources: pa.Array) -> pa.Array:
        return pa.array(map(tokenize_page, sources.to_pylist()), result_type)

    tokens = frames.make_text_udf(tokenize_batch, _PAGE_TOKENS_SCHEMA)("html")
    return (
        pages.select(_extract_host().alias("host"), "html")
        .filter(col("host") != "")
        .select("host", xxhash64("html").alias("page"), tokens.alias("outline"))
        .dropDuplicates(["host", "page"])
        .select("host", "page", "outline.*")
    )


def _find_frequent_classes(
    outlines: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Group each host's tokens by occurrence vector and keep the large, frequent classes.

    The vector is never materialized. Its hash is aggregated page by page, so partial aggregation
    reduces a large host to one row per token before the shuffle. Classes with text but no tags are
    dropped, since they are duplicated articles or quotations rather than templates.
    """
    vectors = (
        outlines.select("host", "page", inline("tokens"))
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("page", "times")).alias("vector"),
            count("*").alias("support"),
            (F.sum("prose") / count("*")).alias("prose"),
            (F.max("times") > 1).alias("repeats"),
        )
    )
    is_opening_tag = col("token") % outline.KINDS == outline.OPENS
    slot = when(is_opening_tag, struct("token", "prose", "repeats"))
    return (
        vectors.filter(col("support") >= thresholds.min_pages)
        .groupBy("host", "vector", "support")
        .agg(collect_list("token").alias("tokens"), collect_list(slot).alias("slots"))
        .filter(size("slots") > 0)
        .select(
            "host", "vector", "support", "tokens", sort_array("slots").alias("slots")
        )
    )


def _filter_valid_classes(
    outlines: DataFrame, classes: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    locate_classes_udf = _make_page_udf(
        _locate_classes, _Candidates.of, _PLACEMENT_SCHEMA
    )
    placements = locate_classes_udf(
        struct("sequence", "headings", "passages"), "classes"
    )
    content_hash = xxhash64("headings", "holds")
    min_valid_pages = thresholds.min_valid * col("support")
    meets_min_share = col("support") >= thresholds.min_share * col("parent_pages")
    return (
        _with_classes(
            outlines.drop("tokens"), classes.drop("slots"), "sequence", "page"
        )
        .select(
            "host", xxhash64("headings").alias("headings"), inline_outer(placements)
        )
        .groupBy("host", "vector", "tokens")
        .agg(
            count("*").alias("valid"),
            count("parent_pages").alias("nested"),
            F.min("parent").alias("parent"),
            F.min("parent_pages").alias("parent_pages"),
            (F.min(content_hash) != F.max(content_hash)).alias("stories_differ"),
        )
        .filter(col("valid") >= thresholds.min_valid * thresholds.min_pages)
        .join(classes.drop("tokens"), ["host", "vector"])
        .filter(col("valid") >= min_valid_pages)
        .filter(
            col("stories_differ")
            | (meets_min_share & (col("nested") >= min_valid_pages))
        )
        .select("host", "vector", "support", "parent", "tokens", "slots")
    )


@dataclass(frozen=True)
class _Candidates:
    class_of: dict[int, int]
    support: dict[int, int]

    @classmethod
    def of(cls, classes: list[dict]) -> "_Candidates":
        return cls(
            {
                token: token_class["vector"]
                for token_class in classes
                for token in token_class["tokens"]
            },
            {token_class["vector"]: token_class["support"] for token_class in classes},
        )


def _locate_classes(page: dict, candidates: _Candidates) -> list[tuple]:
    """Return a page's valid classes, with their parent's support and a hash of the enclosed passages.

    The parent's support is zero for a top-level class and null for an interleaved one.
    """
    sequence = page["sequence"]
    passages = set(page["passages"])
    placements = {
        class_id: (order, parent, candidates.support.get(parent, 0))
        for class_id, order, parent in nest_classes(sequence, candidates.class_of)
    }
    for class_id, order in _layout_classes(page, candidates).items():
        placements.setdefault(class_id, (order, None, None))

    running_sum, prefix_sums = 0, defaultdict(int)
    for token in sequence:
        prefix_sums[token] += running_sum
        if token in passages:
            running_sum += token
    return [
        (
            class_id,
            order,
            parent,
            parent_support,
            (prefix_sums[order[-1]] - prefix_sums[order[0]]) % (1 << 63),
        )
        for class_id, (order, parent, parent_support) in placements.items()
    ]


def _layout_classes(page: dict, candidates: _Candidates) -> dict[int, list[int]]:
    """Return the classes that may interleave with others, each with its ordered tokens.

    When layouts share elements, the tokens that occur once in each are split into several
    interleaved classes, although they would form one class on that layout's pages alone. A class
    whose text fills the title or a repeated element of a more frequent class is treated as an
    article and excluded.
    """
    sequence = page["sequence"]
    title = page["headings"][:1]
    class_by_token = candidates.class_of
    support = candidates.support
    token_counts = Counter(sequence)
    token_orders = defaultdict(list)
    article_classes = set()
    path = [None]
    for token in sequence:
        class_id = class_by_token.get(token) if token_counts[token] == 1 else None
        if class_id is not None:
            token_orders[class_id].append(token)
        if token % outline.KINDS == outline.OPENS:
            path.append(token)
        elif token % outline.KINDS == outline.CLOSES:
            path.pop()
        elif (
            class_id is not None
            and (token in title or token_counts[path[-1]] > 1)
            and support.get(class_by_token.get(path[-1]), 0) > support[class_id]
        ):
            article_classes.add(class_id)
    return {
        class_id: order
        for class_id, order in token_orders.items()
        if class_id not in article_classes
    }


def nest_classes(sequence: list[int], class_by_token: dict[int, int]) -> list[tuple]:
    """Return the classes that are valid on one page, each with its ordered tokens and its parent.

    A class is ordered if the page repeats its tokens in one fixed order, and nested if each
    repetition lies between two adjacent tokens of its parent class.
    """
    classified_tokens = [
        (class_by_token[token], token) for token in sequence if token in class_by_token
    ]
    tokens_by_class = defaultdict(list)
    for class_id, token in classified_tokens:
        tokens_by_class[class_id].append(token)
    token_orders = {}
    for class_id, tokens in tokens_by_class.items():
        order = list(dict.fromkeys(tokens))
        if tokens == order * (len(tokens) // len(order)):
            token_orders[class_id] = order

    parents, open_classes = {}, []
    for class_id, token in classified_tokens:
        if class_id not in token_orders:
            continue
        if token == token_orders[class_id][0]:
            parents[class_id] = open_classes[-1] if open_classes else None
            open_classes.append(class_id)
        while open_classes[-1] != class_id:
            del token_orders[open_classes.pop()]
        if token == token_orders[class_id][-1]:
            open_classes.pop()
    return [
        (class_id, order, parents[class_id]) for class_id, order in token_orders.items()
    ]


def _with_classes(
    pages: DataFrame, classes: DataFrame, sequence: Column | str, spread_by: str
) -> DataFrame:
    """Join each ``page`` of a ``host`` to the ``classes`` of its layout, serialized as JSON.

    A host with a small template is treated as a single layout. On other hosts, a page gets only the
    classes in its ``sequence``, so row size does not grow with the host's number of layouts.
    """
    class_struct = struct(*classes.drop("host").columns).alias("class")
    template_sizes = classes.groupBy("host").agg(F.sum(size("tokens")).alias("size"))
    large_hosts = stage(template_sizes.filter(col("size") > MAX_HOST_TOKENS))
    host_layout = col("host").cast("binary")
    if large_hosts.isEmpty():
        pages = pages.withColumn("layout", host_layout)
        members = classes.withColumn("layout", host_layout)
    else:
        classes = _join_lookup(classes, large_hosts, "host", "vector", "left")
        is_large_host = col("size").isNotNull()
        pages = pages.withColumn("page", frames.hash128("host", "page"))
        large_host_pages = _join_lookup(pages, large_hosts, "host", spread_by, "inner")
        sequences = large_host_pages.select(
            "host", "page", array_distinct(sequence).alias("tokens")
        )
        layouts = stage(
            _assign_layouts(stage(sequences), classes.filter(is_large_host))
        )
        pages = _join_lookup(
            pages, layouts.select("page", "layout"), "page", spread_by, "left"
        )
        pages = pages.withColumn("layout", coalesce("layout", host_layout))
        members = _layout_members(layouts, classes.filter(is_large_host)).unionByName(
            classes.filter(~is_large_host).withColumn("layout", host_layout)
        )
    classes_by_layout = members.groupBy("layout").agg(
        to_json(collect_list(class_struct)).alias("classes")
    )
    return _join_lookup(pages, stage(classes_by_layout), "layout", spread_by, "left")


def _assign_layouts(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """Collect the classes in each page's ``tokens`` as ``members`` and hash them into ``layout``."""

    def explode_tokens(rows: DataFrame, id_col: Column | str) -> DataFrame:
        tokens = rows.withColumn("token", explode("tokens"))
        return tokens.select(xxhash64("host", "token").alias("token"), id_col)

    class_lookup = stage(
        explode_tokens(classes, xxhash64("host", "vector").alias("member"))
    )
    return (
        _join_lookup(
            explode_tokens(pages, "page"), class_lookup, "token", "page", "inner"
        )
        .groupBy("page")
        .agg(sort_array(collect_set("member")).alias("members"))
        .withColumn("layout", frames.hash128("members"))
    )


def _layout_members(layouts: DataFrame, classes: DataFrame) -> DataFrame:
    """Return one row for each class in each ``layout``."""
    members = layouts.dropDuplicates(["layout"]).select(
        "layout", explode("members").alias("key")
    )
    keyed_classes = stage(classes.withColumn("key", xxhash64("host", "vector")))
    return _join_lookup(members, keyed_classes, "key", "layout", "inner").drop("key")


def _join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str
) -> DataFrame:
    """Join a staged ``lookup`` to ``rows``: broadcast if its measured size is small, else salted."""
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    if (
        lookup.select(row_bytes.alias("n")).agg(F.sum("n")).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    return frames.salted_join(rows, lookup, key, spread_by, how=how)


def _make_page_udf(
    process_page: Callable, prepare_classes: Callable, return_schema: str
) -> Callable[..., Column]:
    """Build an Arrow UDF over a page and its classes, caching the prepared classes per layout."""
    result_type = frames.arrow_type(return_schema)

    @arrow_udf(return_schema)
    def match_template(pages: pa.Array, classes: pa.Array) -> pa.Array:
        load_classes = cache(
            lambda classes_json: prepare_classes(json.loads(classes_json or "[]"))
        )
        pairs = zip(pages, classes, strict=True)
        results = (
            process_page(page.as_py(), load_classes(classes_json.as_py()))
            for page, classes_json in pairs
        )
        return pa.array(results, result_type, size=len(pages))

    return match_template


@dataclass(frozen=True)
class _Template:
    tokens: frozenset[int]
    usual_prose: dict[int, float]
    repeating: frozenset[int]

    @classmethod
    def of(cls, classes: list[dict]) -> "_Template":
        slots = [slot for token_class in classes for slot in token_class["slots"]]
        return cls(
            frozenset(
                token for token_class in classes for token in token_class["tokens"]
            ),
            {slot["token"]: slot["prose"] for slot in slots},
            frozenset(slot["token"] for slot in slots if slot["repeats"]),
        )


def _extract_page_text(source: str, template: _Template) -> str:
    page = outline.parse(source)
    _mark_comments(page, template)
    content_blocks = [
        block for block in page.content if block.token not in template.tokens
    ]
    # If a host's pages differ only in boilerplate, their shared content is the article.
    if not content_blocks and not _is_missing_expected_prose(page, template):
        content_blocks, template = page.content, _Template.of([])

    article_tokens = {_find_article_element(page, content_blocks, template).token}
    for element in page.elements.values():
        if element.parent and element.parent.token in article_tokens:
            article_tokens.add(element.token)
    title_tokens = [
        block.element.token for block in content_blocks if block.element.tag == "h1"
    ]
    if article_tokens.isdisjoint(title_tokens):
        article_tokens.update(title_tokens[:1])
    return " ".join(
        b.text
        for b in content_blocks
        if b.element.token in article_tokens and not _is_menu_item(b)
    )


def _mark_comments(page: Outline, template: _Template) -> None:
    """Mark reader comments as boilerplate when no CSS class name identifies them.

    The article body is the first run of paragraphs after the title. A comment is a record that
    repeats on this or another page of the host, follows the article body, and starts with a byline.
    """
    repeating_tokens = template.repeating.union(
        t for t, n in Counter(page.tokens).items() if n > 1
    )
    blocks = dropwhile(lambda block: block.element.tag != "h1", page.content)
    paragraphs = (block.element for block in blocks if block.element.tag == "p")
    article = next(
        (element.parent for element in paragraphs if element.token in repeating_tokens),
        None,
    )
    if article is None:
        return

    article_path = page.totals(Counter([article.token]))
    container_by_token = {article.token: article.token}
    for token, element in page.elements.items():
        if token in article_path:
            continue
        if element.parent.token in container_by_token:
            container_by_token[token] = container_by_token[element.parent.token]
        elif (
            token in repeating_tokens
            and element.named
            and element.tag in ("div", "li", "article")
        ):
            container_by_token[token] = token
    records = defaultdict(list)
    for block in blocks:
        if (
            container := container_by_token.get(block.element.token, article.token)
        ) != article.token:
            records[container].append(block)
    comment_containers = {
        container for container, fields in records.items() if _is_comment(fields)
    }
    for token, container in container_by_token.items():
        page.elements[token].furniture |= container in comment_containers


def _is_comment(fields: list[Block]) -> bool:
    """Return whether a record has several slots, only short text in the first, and no h1-h3 heading."""
    bylines = [block.text for block in fields if block.element is fields[0].element]
    return (
        len(bylines) < len(fields)
        and max(map(len, bylines)) <= _MAX_BYLINE_CHARS
        and not any(block.element.tag in ("h1", "h2", "h3") for block in fields)
    )


def _is_missing_expected_prose(page: Outline, template: _Template) -> bool:
    prose_chars = outline.prose_by_element(page.content)
    return any(
        template.usual_prose.get(token, 0) > prose_chars[token]
        for token in page.elements
    )


def _is_menu_item(block: Block) -> bool:
    is_paragraph = block.element.tag == "p" or block.element.tag in outline.HEADINGS
    return not is_paragraph and 4 * block.prose < len(block.text)


def _find_article_element(
    page: Outline, content_blocks: list[Block], template: _Template
) -> Element:
    """Return the innermost element that contains the page's main prose.

    An element's weight combines its prose length on this page with its mean across the host, so a
    short article is still found next to a long advert.
    """
    content_chars, total_chars = map(
        outline.prose_by_element, (content_blocks, page.content)
    )
    element_weights = Counter()
    for token, element in page.elements.items():
        if element.furniture:
            continue
        boilerplate_chars = total_chars[token] - content_chars[token]
        mean_content_chars = (
            template.usual_prose.get(token, total_chars[token]) - boilerplate_chars
        )
        element_weights[token] = content_chars[token] + _HOST_WEIGHT * max(
            mean_content_chars, 0
        )
    subtree_weights = page.totals(element_weights)
    title_counts = page.titled(content_blocks)

    def get_weight(element: Element) -> float:
        return subtree_weights[element.token]

    current, *descendants = page.elements.values()
    for tag in ("main", "article"):
        semantic_elements = [
            element
            for element in descendants
            if element.tag == tag
            and (
                title_counts[element.token]
                or get_weight(element) > _ARTICLE_SHARE * get_weight(current)
            )
        ]
        current = max(
            semantic_elements,
            key=lambda e: (title_counts[e.token] > 0, get_weight(e)),
            default=current,
        )

    children = defaultdict(list)
    for element in descendants:
        children[element.parent.token].append(element)
    while current.tag != "article":
        layout_children = [
            child
            for child in children[current.token]
            if child.tag in outline.LAYOUT_TAGS
        ]
        best_child = max(layout_children, key=get_weight, default=None)
        if (
            best_child is None
            or not (best_child.named or children[best_child.token])
            or get_weight(best_child) <= _DOMINANT_SHARE * get_weight(current)
            or sum(map(get_weight, layout_children))
            < (1 - _OWN_SHARE) * get_weight(current)
        ):
            break
        current = best_child
    return current
