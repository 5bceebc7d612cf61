"""Extract the main text of web pages by inferring each host's template.

Based on Arasu and Garcia-Molina, "Extracting structured data from web pages" (2003). Tokens with the same
occurrence vector (per-page counts across a host) form an equivalence class. Frequent classes that are
consistently ordered and properly nested make up the template, and the remaining text fills its slots. The
article is the part of the template whose slots contain the most prose across the host.

Occurrence vectors are never materialized. Each is aggregated into a hash, so a host of any size can be
distributed across the cluster, and a template is never larger than a few average pages of its host.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    every,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from skirmish.llm.frames import settle, iter_text_slices, sanitize_text
from skirmish.llm.markup import Block, Element, Page, parse_page

_HOST_PATTERN = r"^\s*(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_STAT_COLUMNS = ("count", "place", "chars", "prose", "held")
_OCCURRENCE_SCHEMA = "host long, page long, token long, is_text boolean, " + ", ".join(
    f"{name} long" for name in _STAT_COLUMNS
)
_MIN_SLOT_SHARE = 0.1
_MIN_PROSE_SHARE = 0.2
_MIN_SIBLING_SHARE = 0.6
_DECLARED_WEIGHT = 8


def extract_main_text(
    pages: DataFrame, min_support: float = 0.3, min_pages: int = 4
) -> DataFrame:
    """Return each page's `page_id`, `url` and article `text`, with one block per line.

    An equivalence class must occur on at least a `min_support` fraction of its host's pages. Text counts as
    template only if it appears on at least `min_pages` pages, since a few articles may share a line. Slots
    that the markup identifies as boilerplate (menus, ads, comments, etc.) are also removed. A page that is
    the only one on its host, or has no parseable host, serves as its own template.

    Null or empty `html` yields empty text. Each input row produces one output row regardless of its id.
    Other columns are ignored.
    """
    host = nullif(
        lower(regexp_extract(col("url").cast("string"), _HOST_PATTERN, 1)), lit("")
    )
    keyed_pages = pages.select(
        "page_id",
        "url",
        when(host.isNotNull(), xxhash64(host)).alias("host"),
        sanitize_text("html").alias("html"),
    )
    templates = settle(
        _infer_templates(keyed_pages.dropna(subset="host"), min_support, min_pages)
    )
    schema = keyed_pages.select("page_id", "url", col("html").alias("text")).schema
    return keyed_pages.join(templates.lookup, "host", "left").mapInArrow(
        _extract_text_batches, schema
    )


def _infer_templates(pages: DataFrame, min_support: float, min_pages: int) -> DataFrame:
    """Return a JSON `template` per `host`, listing its frequent classes with tokens in average position order."""
    occurrences = pages.select(
        "host", xxhash64("html").alias("page"), "html"
    ).mapInArrow(_count_token_occurrences, _OCCURRENCE_SCHEMA)
    totals = [F.sum(name).alias(name) for name in _STAT_COLUMNS]
    token_stats = occurrences.groupBy("host", "token", "is_text").agg(
        F.count("*").alias("support"),
        F.sum(F.hash("page", "count")).alias("vector"),
        *totals,
    )
    shared_tokens = settle(
        token_stats.filter(
            col("support") >= when(col("is_text"), min_pages).otherwise(2)
        )
    ).rows
    hosts = settle(shared_tokens.groupBy("host").agg(F.max("support").alias("n_pages")))
    # Materialize this join separately so that a large host can be split across many tasks.
    frequent_tokens = settle(
        shared_tokens.join(hosts.lookup, "host").filter(
            col("support") >= min_support * col("n_pages")
        )
    ).rows
    members = sort_array(
        collect_list(
            struct("place", "token", "is_text", "count", "chars", "prose", "held")
        )
    )
    classes = frequent_tokens.groupBy("host", "support", "count", "vector").agg(
        members.alias("members"), every("is_text").alias("bare")
    )
    # A text-only class (no element shares its vector) is a line common to many articles, not template text.
    outermost_first = struct((-col("support")).alias("rarity"), "count", "members")
    return (
        classes.filter(~col("bare"))
        .groupBy("host")
        .agg(to_json(sort_array(collect_list(outermost_first))).alias("template"))
    )


def _count_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield stats per page and token: `count`, first-seen order (`place`), text lengths and container prose (`held`)."""
    for rows in (
        batch[part] for batch in batches for part in iter_text_slices(batch["html"])
    ):
        records = []
        for row, html in enumerate(rows["html"].to_pylist()):
            page, chars, prose, container_prose = (
                parse_page(html),
                defaultdict(int),
                defaultdict(int),
                defaultdict(int),
            )
            for block in page.blocks:
                chars[block.element.token] += len(block.text)
                prose[block.element.token] += block.prose
                prose[block.token] += block.prose
                container_prose[block.element.holder.token] += (
                    0 if block.element.furniture else block.prose
                )
            text_tokens = {block.token for block in page.blocks}
            records += [
                (
                    row,
                    token,
                    token in text_tokens,
                    count,
                    position,
                    chars[token],
                    prose[token],
                    container_prose[token],
                )
                for position, (token, count) in enumerate(Counter(page.tokens).items())
            ]
        row_indices, *columns = map(pa.array, zip(*records))
        names = ["host", "page", "token", "is_text", *_STAT_COLUMNS]
        yield pa.record_batch(
            [rows["host"].take(row_indices), rows["page"].take(row_indices), *columns],
            names,
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[part] for batch in batches for part in iter_text_slices(batch["html"])
    ):
        encoded = rows["template"].fill_null("[]").dictionary_encode()
        templates = [
            json.loads(template) for template in encoded.dictionary.to_pylist()
        ]
        texts = [
            _extract_page_text(parse_page(html), templates[template_index])
            for html, template_index in zip(
                rows["html"].to_pylist(), encoded.indices.to_pylist()
            )
        ]
        yield rows.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _match_nested_classes(tokens: list[int], classes: list[dict]) -> dict[int, dict]:
    """Return host-level stats for each token whose equivalence class is valid on this page.

    A class is valid if every occurrence has its tokens in the expected order and lies within a single slot
    of the enclosing classes. For an invalid class, only the element tokens stay in the template.
    """
    token_positions = defaultdict(list)
    for position, token in enumerate(tokens):
        token_positions[token].append(position)
    template, is_matched, slot_ids = {}, [False] * len(tokens), [0] * len(tokens)
    for token_class in classes:
        expected = [member["token"] for member in token_class["members"]]
        positions = sorted(
            position for token in expected for position in token_positions[token]
        )
        is_ordered = [tokens[position] for position in positions] == expected * (
            len(positions) // len(expected)
        )
        occurrences = zip(
            positions[:: len(expected)], positions[len(expected) - 1 :: len(expected)]
        )
        is_valid = is_ordered and all(
            slot_ids[first] == slot_ids[last] for first, last in occurrences
        )
        template |= {
            member["token"]: member
            for member in token_class["members"]
            if is_valid or not member["is_text"]
        }
        if is_valid and positions:
            for position in positions:
                is_matched[position] = True
            slot_ids = list(accumulate(is_matched))
    return template


def _extract_page_text(page: Page, classes: list[dict]) -> str:
    template = _match_nested_classes(page.tokens, classes)
    blocks = [block for block in page.blocks if not block.element.furniture]
    container_prose = {token: stats["held"] for token, stats in template.items()}
    static_tokens = {
        block.token: block.element.holder.token
        for block in blocks
        if block.token in template
    }
    if sum(template[token]["prose"] for token in static_tokens) > (
        1 - _MIN_SLOT_SHARE
    ) * sum(container_prose.values()):
        # Nearly identical pages are duplicates of one article, so their shared text is not boilerplate.
        static_tokens = {}
    for token, container_token in static_tokens.items():
        if container_token in container_prose:
            container_prose[container_token] -= template[token]["prose"]
    avg_prose = {
        token: prose / template[token]["count"]
        for token, prose in container_prose.items()
    }

    slots = [
        block
        for block in blocks
        if block.token not in static_tokens and not _is_link_list(block, template)
    ]
    body = _find_body_containers(slots, avg_prose)
    if not body:
        return ""
    template_blocks = set(blocks).difference(slots)
    return "\n".join(
        block.text
        for block in _select_article_blocks(
            page, body, slots, template_blocks, template
        )
    )


def _is_link_list(block: Block, template: dict[int, dict]) -> bool:
    """Return whether this slot contains mostly link text across the host."""
    stats = template.get(block.element.token)
    return (
        bool(stats)
        and block.element.tag != "h1"
        and stats["prose"] < _MIN_PROSE_SHARE * stats["chars"]
    )


def _find_body_containers(
    slots: list[Block], avg_prose: dict[int, float]
) -> list[Element]:
    """Return the container with the most prose on average, followed by any similar siblings the body spans."""
    page_prose = defaultdict(int)
    for block in slots:
        page_prose[block.element.holder] += block.prose
    weights = {
        container: avg_prose.get(container.token, prose)
        for container, prose in page_prose.items()
    }
    declared_main = {
        block.element.holder
        for block in slots
        if block.element.in_main or block.element.tag == "h1"
    }
    if not weights:
        return []
    best = max(
        weights,
        key=lambda container: weights[container]
        * (_DECLARED_WEIGHT if container in declared_main else 1),
    )
    if (
        best not in declared_main
        and best.token in avg_prose
        and weights[best] < _MIN_SLOT_SHARE * max(avg_prose.values())
    ):
        # The host's usual article container is empty or missing on this page.
        return []
    siblings = [
        other
        for other in weights
        if (other.parent, other.label) == (best.parent, best.label)
    ]
    spans_siblings = weights[best] < _MIN_SIBLING_SHARE * sum(
        map(weights.get, siblings)
    )
    return [
        best,
        *(other for other in siblings if spans_siblings and other is not best),
    ]


def _select_article_blocks(
    page: Page,
    body: list[Element],
    slots: list[Block],
    template_blocks: set[Block],
    template: dict,
) -> list[Block]:
    """Return the slots in and around the body, excluding boilerplate such as ads and comments.

    A subtree off the body is boilerplate if it contains template text, or is a template container other than
    the lead below the title. Subtrees with special content, such as tables or quotations, are kept.
    """
    region = body[0].article or (body[0] if len(body) == 1 else body[0].parent)
    token_weights, containers = Counter(), set(body)
    for block in slots:
        token_weights[block.element.token] += (1 + block.prose) * (
            block.element.holder in containers
        )
    [(paragraph_token, _)] = token_weights.most_common(1)
    paragraphs = [block for block in slots if block.element.token == paragraph_token]
    titles = [block for block in slots if block.element.tag == "h1"]
    content_ancestors = set()
    for element in (*body, *(block.element for block in titles + paragraphs)):
        while element and element not in content_ancestors:
            content_ancestors.add(element)
            element = element.parent

    subtree_root = {region: None}
    for element in page.elements:
        if element.parent in subtree_root:
            subtree_root[element] = (
                None
                if element in content_ancestors
                else subtree_root[element.parent] or element
            )
    lead_blocks = set(
        slots[slots.index(titles[0]) : slots.index(paragraphs[0])] if titles else []
    )
    candidate_roots = {
        subtree_root.get(block.element) for block in slots if block not in lead_blocks
    }
    boilerplate_roots = {
        root
        for root in candidate_roots
        if root and root.tag == "div" and root.token in template
    }
    boilerplate_roots |= {subtree_root.get(block.element) for block in template_blocks}
    boilerplate_roots -= {
        None,
        *(
            subtree_root.get(block.element)
            for block in slots
            if _is_special_content(block.element)
        ),
    }

    if not any(title.element in subtree_root for title in titles):
        subtree_root |= {
            title.element: None
            for title in titles
            if title.element.parent is region.parent
        }
    return [
        block
        for block in slots
        if block.element in subtree_root
        and subtree_root[block.element] not in boilerplate_roots
    ]


def _is_special_content(element: Element) -> bool:
    return element.tag in ("pre", "td", "th", "figcaption", "blockquote")
