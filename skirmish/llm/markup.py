"""Parse an HTML page into a token sequence of block-level elements and text blocks.

Each token is a hash that includes the path from the root, so the same tag or text gets a different token
under a different path. Malformed HTML is handled roughly as browsers handle it and never raises an error.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# Container tags can hold a whole article, block tags end a text block, and void tags have no content.
CONTAINER_TAGS = frozenset("html body main article div td center form".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hgroup li menu nav ol p pre section summary table tbody tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object select svg template "
    "video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer foot footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Boilerplate tags and keywords that also appear on full-page wrappers, e.g. "content-sidebar-wrap".
LAYOUT_HINTS = frozenset("form menu nav navbar navigation sidebar widget".split())

_MAX_UNWRAPPED_SHARE = 0.1
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:tag|category)[-_]|(?:\S{1,40}[-_])?(?:has|with|no|and)[-_])\S++"
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{8})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `holder` is its nearest container, possibly itself, and `furniture` flags boilerplate."""

    tag: str
    label: str = ""
    token: int = 0
    parent: "Element | None" = None
    holder: "Element | None" = None
    article: "Element | None" = None
    in_main: bool = False
    furniture: bool = False
    hints: frozenset[str] = frozenset()
    n_unnamed: int = 0


@dataclass(eq=False, slots=True)
class Block:
    """A text block. `prose` is the number of characters outside links."""

    token: int
    element: Element
    text: str
    prose: int


@dataclass
class Page:
    """A parsed page: its elements, text blocks and their tokens, each in document order."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse HTML, dropping comments, scripts and styles, decoding entities and collapsing whitespace."""
    page = _parse_page(markup, set())
    wrapper_tokens = _find_layout_wrappers(page)
    return _parse_page(markup, wrapper_tokens) if wrapper_tokens else page


def _find_layout_wrappers(page: Page) -> set[int]:
    """Return the tokens of layout containers misclassified as boilerplate, such as a form wrapping the page.

    A wrapper contains both an `h1` and other boilerplate, and the page has almost no content outside it.
    """
    content_blocks = [block for block in page.blocks if not block.element.furniture]
    if any(
        block.element.tag == "h1" or block.element.in_main for block in content_blocks
    ):
        return set()
    if sum(block.prose for block in content_blocks) > _MAX_UNWRAPPED_SHARE * sum(
        block.prose for block in page.blocks
    ):
        return set()
    title_ancestors = _collect_ancestors(
        element for element in page.elements if element.tag == "h1"
    )
    boilerplate_ancestors = _collect_ancestors(
        element
        for element in page.elements
        if element.hints and element.tag in BLOCK_TAGS
    )
    candidates = (
        element
        for element in title_ancestors & boilerplate_ancestors
        if element.hints and element.tag in CONTAINER_TAGS
    )
    return {element.token for element in candidates if element.hints <= LAYOUT_HINTS}


def _collect_ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _parse_page(markup: str, wrapper_tokens: set[int]) -> Page:
    root = Element("")
    root.holder = root
    page, stack, open_tag_counts = Page([root], [], [root.token]), [root], Counter()
    text_parts, n_link_chars, in_link = [], 0, False

    def flush_block() -> None:
        nonlocal n_link_chars
        if text_parts and (text := " ".join("".join(text_parts).split())):
            parent = next(
                (element for element in reversed(stack) if element.tag in BLOCK_TAGS),
                root,
            )
            page.blocks.append(
                Block(
                    _hash_path_token(parent, text),
                    parent,
                    text,
                    max(len(text) - n_link_chars, 0),
                )
            )
            page.tokens.append(page.blocks[-1].token)
        text_parts.clear()
        n_link_chars = 0

    def close_element() -> str:
        open_tag_counts[tag := stack.pop().tag] -= 1
        return tag

    parts = _MARKUP.split(markup) + [None] * _MARKUP.groups
    for text, closing_slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and (stack[-1].tag in BLOCK_TAGS or not stack[-1].furniture):
            text_parts.append(
                html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            n_link_chars += in_link * len(text_parts[-1])
        tag = (tag or "").lower()
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            flush_block()
        if tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
        elif closing_slash:
            in_link = in_link and tag not in CONTAINER_TAGS
            while open_tag_counts[tag] and close_element() != tag:
                pass
        elif (
            tag in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or (attributes or open_tag_counts[tag])
            and tag not in VOID_TAGS
        ):
            while tag in BLOCK_TAGS and (
                open_tag_counts["p"]
                or stack[-1].tag in IMPLIED_END_TAGS.get(tag, "").split()
            ):
                close_element()
            if tag in BLOCK_TAGS or not attributes.endswith("/"):
                stack.append(
                    element := _create_child(stack[-1], tag, attributes, wrapper_tokens)
                )
                open_tag_counts[tag] += 1
                page.elements.append(element)
                page.tokens += [element.token] * (tag in BLOCK_TAGS)
    flush_block()
    return page


def _hash_path_token(parent: Element, segment: str) -> int:
    return xxh3_64_intdigest(segment.encode(), seed=parent.token) >> 1


def _create_child(
    parent: Element, tag: str, attributes: str, wrapper_tokens: set[int]
) -> Element:
    keywords, is_hidden = (
        _parse_attributes(attributes)
        if attributes and tag not in ("html", "body")
        else ([], False)
    )
    label = segment = " ".join([tag, *keywords[:3]])
    if tag in CONTAINER_TAGS and not keywords:
        # Containers without class, id or role keywords can only be distinguished by sibling position.
        parent.n_unnamed += 1
        segment = f"{tag} {parent.n_unnamed}"
    token = (
        _hash_path_token(parent, f"<{segment}") if tag in BLOCK_TAGS else parent.token
    )
    hints = BOILERPLATE_KEYWORDS.intersection(keywords) | BOILERPLATE_TAGS.intersection(
        [tag]
    )
    is_wrapper = tag in CONTAINER_TAGS and token in wrapper_tokens
    has_boilerplate_hint = (
        bool(hints - {"header"} if parent.article else hints) and not is_wrapper
    )
    is_boilerplate = (
        is_hidden or tag != "main" and (parent.furniture or has_boilerplate_hint)
    )
    in_main = parent.in_main or tag in ("main", "article")
    element = Element(
        tag,
        label,
        token,
        parent,
        parent.holder,
        parent.article,
        in_main,
        is_boilerplate,
        hints,
    )
    if tag in CONTAINER_TAGS:
        element.holder = element
    if tag == "article":
        element.article = element
    return element


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    keyword_text = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return re.findall("[a-z]+", _STATE_CLASS.sub("", keyword_text)), is_hidden
