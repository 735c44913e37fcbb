"""Parse a web page into a well-nested tree of structural tags and text blocks."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TEXT_LABEL = "#text"
LINKS_LABEL = "#links"

# HTML tag names, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p blockquote pre figcaption caption".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture "
    "q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = frozenset("base link meta".split())
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
    "option": ("option",),
}
# Tag names, and words in class, id and role attributes, that indicate boilerplate rather than
# article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form head header label menu nav select svg".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header hidden masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related replies reply share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# Words that make a boilerplate marker ambiguous: the container may only wrap or sit next to the
# boilerplate. This does not apply to comment sections.
_CONTENT_WORDS = frozenset(
    "article body container content entry layout main page post story text wrap wrapper".split()
)
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
# Prefixes of modifier classes like "has-sidebar", which describe an element but do not identify it.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Inline elements use fewer markers, as "comment" or "header" also mark code and linked headings.
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement hidden promo sponsor sponsored".split()
)
_ARTICLE_TAGS = PROSE_TAGS | {"article", "main"}
# Expressions are traversed recursively, so trees are flattened from this depth on.
_MAX_DEPTH = 80

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/<>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Element(NamedTuple):
    """A tag labelled with its name and class, id and role words, or a text block with its index."""

    label: str
    children: list["Element"]
    block: int | None = None


def get_tag_name(label: str) -> str:
    """Return the tag name from a label such as ``div.post.body``."""
    return label.partition(".")[0]


def find_boilerplate_markers(label: str) -> frozenset[str]:
    """Return any tag name or words in the label that indicate boilerplate."""
    tag, *words = label.split(".")
    if tag in ("html", "body", "main"):
        return frozenset()
    return _BOILERPLATE_WORDS.intersection(words) | _BOILERPLATE_TAGS.intersection(
        [tag]
    )


def is_ambiguous_container(label: str) -> bool:
    """Return whether a boilerplate-like label, e.g. ``div.content.sidebar``, may be the article."""
    words = set(label.split("."))
    is_boilerplate = get_tag_name(label) in _BOILERPLATE_TAGS or words & (
        _COMMENT_WORDS | {"hidden"}
    )
    return bool(words & _CONTENT_WORDS) and not is_boilerplate


def parse(html: str) -> tuple[Element, list[str]]:
    """Parse HTML into a tree of the elements that contain text, and its text blocks in page order.

    Inline markup, inline adverts, comments, scripts and styles are stripped, character references
    are decoded and whitespace is collapsed. Missing and stray end tags are repaired as in browsers.

    Tags are paired at any depth. From depth 80 on, the tree keeps only the outermost boilerplate,
    article, main and prose elements of each kind; other elements are replaced by their children.
    """
    builder, position = _TreeBuilder(), 0
    for token in _TOKEN_PATTERN.finditer(html):
        if token.start() > position:
            builder.add_text(html[position : token.start()])
        position = token.end()
        _, closing, name, attributes = token.groups()
        if closing:
            builder.close(name.lower())
        elif name:
            builder.open(name.lower(), attributes)
    builder.add_text(html[position:])
    builder.close_down_to(1)
    return builder.stack[0], builder.blocks


def _build_label(name: str, attributes: str) -> str:
    """Build a label from the tag name and the words in its class, id and role attributes.

    Words containing digits are dropped, since they identify pages rather than parts of a page.
    """
    words = set()
    for attribute, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if attribute in ("class", "id", "role"):
            for parts in (re.findall(r"[^\W_]+", token) for token in value.split()):
                if _MODIFIER_WORDS.isdisjoint(parts[:-1]):
                    words.update(filter(str.isalpha, parts))
        elif attribute == "hidden" or "display:none" in value.replace(" ", ""):
            words.add("hidden")
    return ".".join([name, *sorted(words)])


def _is_inline_advert(name: str, attributes: str) -> bool:
    if name in _VOID_TAGS or not attributes or attributes.endswith("/"):
        return False
    return not _INLINE_BOILERPLATE_WORDS.isdisjoint(
        _build_label(name, attributes).split(".")
    )


def _find_main_content_containers(root: Element) -> set[int]:
    """Return the ``id()`` of each ``article`` with an ``h1``, and of ancestors of it or ``main``."""
    elements = [root]
    titled_ids = set()
    container_ids = set()
    for element in elements:
        elements.extend(element.children)
    for element in reversed(elements):
        tag = get_tag_name(element.label)
        if tag == "h1" or any(id(child) in titled_ids for child in element.children):
            titled_ids.add(id(element))
        child_has_content = (
            get_tag_name(child.label) == "main" or id(child) in container_ids
            for child in element.children
        )
        if tag == "article" and id(element) in titled_ids or any(child_has_content):
            container_ids.add(id(element))
    return container_ids


def _flatten_tree(root: Element) -> Element:
    """Flatten a subtree, keeping all text blocks and the outermost element of each kind."""
    flattened = Element(root.label, [])
    container_ids = _find_main_content_containers(root)
    stack = [(child, flattened, frozenset()) for child in reversed(root.children)]
    while stack:
        element, parent, ancestor_kinds = stack.pop()
        markers = (
            ()
            if id(element) in container_ids
            else find_boilerplate_markers(element.label)
        )
        # Track headers as a separate kind, since a header inside an article is not boilerplate.
        kinds = {marker if marker == "header" else "furniture" for marker in markers}
        kinds |= _ARTICLE_TAGS & {get_tag_name(element.label)}
        if element.block is not None or kinds - ancestor_kinds:
            parent.children.append(element._replace(children=[]))
            parent, ancestor_kinds = parent.children[-1], ancestor_kinds | kinds
        stack.extend(
            (child, parent, ancestor_kinds) for child in reversed(element.children)
        )
    return flattened


class _TreeBuilder:
    def __init__(self):
        self.stack = [Element("#page", [])]
        self.blocks: list[str] = []
        self._names = ["#page"]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._linked_chars = 0
        self._link_depth = 0
        # Tag stack for the open inline advert and any nested elements with the same tag name.
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if self._muted:
            return
        self._pending.append(unescape(text))
        if self._link_depth:
            self._linked_chars += len(self._pending[-1].strip())

    def open(self, name: str, attributes: str) -> None:
        if name == "a":
            self._link_depth = len(self.stack)
        if name == "br":
            self._pending.append(" ")
        elif name in _INLINE_TAGS:
            if (
                name in self._muted
                or not self._muted
                and _is_inline_advert(name, attributes)
            ):
                self._muted.append(name)
        else:
            self._end_block()
            while self._is_ended_by(name):
                self.close_down_to(len(self.stack) - 1)
            if name not in _VOID_TAGS:
                self._depths[name].append(len(self.stack))
                self.stack.append(
                    Element(_build_label(name, attributes) if attributes else name, [])
                )
                self._names.append(name)

    def close(self, name: str) -> None:
        if name in self._muted:
            self._muted.pop()
        if name == "a":
            self._link_depth = 0
        elif depths := self._depths.get(name):
            self.close_down_to(depths[-1])
        elif name not in _INLINE_TAGS:
            self._end_block()

    def close_down_to(self, depth: int) -> None:
        self._end_block()
        while len(self.stack) > depth:
            self._depths[self._names.pop()].pop()
            if (element := self.stack.pop()).children:
                if len(self.stack) == _MAX_DEPTH - 1:
                    element = _flatten_tree(element)
                self.stack[-1].children.append(element)
        if self._link_depth > depth:
            self._link_depth = 0

    def _is_ended_by(self, name: str) -> bool:
        current = self._names[-1]
        if current == "head":
            return name not in _HEAD_TAGS
        return (
            current == "p"
            and name not in _VOID_TAGS
            or name in _IMPLICITLY_CLOSED_BY.get(current, ())
        )

    def _end_block(self) -> None:
        self._muted.clear()
        if not self._pending:
            return
        if text := " ".join("".join(self._pending).split()):
            is_menu = (
                2 * self._linked_chars > len(text) and self._names[-1] not in PROSE_TAGS
            )
            block = Element(
                LINKS_LABEL if is_menu else TEXT_LABEL, [], len(self.blocks)
            )
            self.stack[-1].children.append(block)
            self.blocks.append(text)
        self._pending, self._linked_chars = [], 0
