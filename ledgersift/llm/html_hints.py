"""Heuristics for classifying HTML elements by tag and attributes."""

from __future__ import annotations

import re
from typing import NamedTuple

PLAIN, FURNITURE, HEADER, MAIN, ARTICLE, TITLE = range(6)

# HTML tags grouped by structural role. All other tags, except custom elements, are treated as inline.
CONTAINER_TAGS = frozenset(
    "address article aside center dialog div fieldset footer form header main menu nav section".split()
)
STRUCTURE_TAGS = frozenset("blockquote details dl figure h1 ol table td th ul".split())
PARAGRAPH_TAGS = frozenset(
    "caption dd dt figcaption h2 h3 h4 h5 h6 hgroup legend li p pre summary tbody tfoot thead tr".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select video".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())

# Classes with these prefixes describe a state or topic rather than the element itself.
_IGNORED_CLASS_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"[a-z0-9]*\d[a-z][a-z0-9]*", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class ElementKind(NamedTuple):
    """Classification of an HTML element.

    ``signature`` identifies its presentation, ``mark`` is the semantic role implied by its markup, and
    ``is_box`` indicates a standalone container.
    """

    signature: str
    mark: int
    is_box: bool
    is_block: bool
    is_node: bool


def classify_element(tag: str, raw_attributes: str) -> ElementKind:
    """Classify an element by its tag and unparsed attribute string."""
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not name.startswith(_IGNORED_CLASS_PREFIXES)
    ]
    identifiers = " ".join(
        [*sorted(classes), attributes.get("id", ""), attributes.get("role", "")]
    ).strip()
    is_container = tag in CONTAINER_TAGS or "-" in tag
    is_block = is_container or tag in STRUCTURE_TAGS or tag in PARAGRAPH_TAGS
    # Heading and anchor ids mirror their text, which may legitimately contain keywords like "cookies" or "sharing".
    is_id_reliable = is_container or tag in ("ul", "ol", "table", "td", "p")
    role = _infer_role(
        tag, attributes, identifiers if is_id_reliable else " ".join(classes)
    )
    signature = f"{tag} {'0'.join(re.split('[0-9]{3,}', identifiers))}".strip()
    is_box = is_container or (is_block and bool(classes) and role != TITLE)
    return ElementKind(
        signature,
        role,
        is_box,
        is_block,
        is_box or tag in STRUCTURE_TAGS or role == FURNITURE,
    )


def _infer_role(tag: str, attributes: dict[str, str], identifiers: str) -> int:
    filtered_identifiers = " ".join(
        part
        for part in re.split(r"[\W_]+", identifiers)
        if len(part) < 40 and not _GENERATED_NAME_PATTERN.fullmatch(part)
    )
    words = {word.lower() for word in _NAME_PART_PATTERN.findall(filtered_identifiers)}
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        return FURNITURE
    if tag == "main" or attributes.get("role") == "main":
        return MAIN
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    if tag == "h1":
        return TITLE
    return (
        HEADER
        if tag == "header"
        or ("header" in words and not words & {"article", "entry", "post"})
        else PLAIN
    )
