"""Tokenizes HTML, including malformed pages, into tags and text runs annotated with their enclosing element."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# HTML tag categories: block-level, void (no end tag), headings, prose, implicitly closed by a sibling with the
# same name, and ignored (non-prose content).
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union(
    "abbr b blockquote br cite code em i mark p pre q s small span strong sub sup u".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Keywords in tag names, roles, classes and IDs that identify boilerplate and main content.
_BOILERPLATE_KEYWORDS = {
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored",
    "comments": "comment comments discussion disqus replies reply respond",
    "footer": "colophon contentinfo copyright foot footer",
    "form": "form login newsletter search signup subscribe",
    "header": "banner header masthead topbar",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination share sharing social toolbar",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "sidebar": "aside complementary recommended related side sidebar teaser widget",
}
BOILERPLATE_ROLE_BY_KEYWORD = {
    keyword: role
    for role, keywords in _BOILERPLATE_KEYWORDS.items()
    for keyword in keywords.split()
}
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
LAYOUT_KEYWORDS = frozenset("has no with without".split())

UNMARKED, BY_CLASS, BY_MAIN, BY_ARTICLE = range(4)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_CLASS_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Python rejects integers with thousands of digits. Truncating is safe, as code points have at most seven digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Element(NamedTuple):
    """An open element and its inherited state: enclosing block, boilerplate role (`furniture`) and content marker."""

    name: str
    block: str = "body"
    furniture: str = ""
    mark: int = UNMARKED
    linked: bool = False
    unseen: bool = False

    def child(self, name: str, attribute_text: str) -> "Element":
        """Create the child element for a start tag inside this element."""
        keywords, is_hidden = (
            _parse_attributes(attribute_text) if attribute_text else ([], False)
        )
        roles = [
            BOILERPLATE_ROLE_BY_KEYWORD[keyword]
            for keyword in (name, *keywords)
            if keyword in BOILERPLATE_ROLE_BY_KEYWORD
        ]
        boilerplate_role = self.furniture
        content_marker = self.mark
        if name in ("article", "main") and "comments" not in roles:
            # Some pages wrap everything in a form, or in a container that is named after its sidebar.
            if name == "main" or boilerplate_role in ("", "form"):
                boilerplate_role = ""
                content_marker = max(
                    content_marker, BY_ARTICLE if name == "article" else BY_MAIN
                )
        elif name in HEADING_TAGS and boilerplate_role == "header" and content_marker:
            boilerplate_role = ""
        elif not boilerplate_role and name not in ("html", "body", *HEADING_TAGS):
            boilerplate_role = roles[0] if roles else ""
            if not boilerplate_role and not CONTENT_KEYWORDS.isdisjoint(keywords):
                content_marker = max(content_marker, BY_CLASS)
        block = name if name in BLOCK_TAGS else self.block
        in_link = self.linked or name == "a"
        return Element(
            name,
            block,
            boilerplate_role,
            content_marker,
            in_link,
            self.unseen or is_hidden or name in IGNORED_TAGS,
        )

    @property
    def skipped(self) -> bool:
        """Whether the element is hidden, or is boilerplate nested inside marked content."""
        return self.unseen or bool(self.furniture and self.mark)


def _parse_attributes(text: str) -> tuple[list[str], bool]:
    """Return the descriptive keywords in an element's attributes, and whether the element is hidden."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(text)
    }
    keywords = []
    for label in " ".join(
        attributes.get(name, "") for name in ("role", "itemprop", "id", "class")
    ).split():
        parts = [part.lower() for part in _CLASS_WORD_PATTERN.findall(label)]
        keywords += parts if LAYOUT_KEYWORDS.isdisjoint(parts) else []
    return keywords, "hidden" in attributes or bool(
        _DISPLAY_NONE_PATTERN.search(attributes.get("style", ""))
    )


class Token(NamedTuple):
    """A text run in an element, or one of its tags if `text` is None. Blocks are numbered in document order."""

    block: int
    element: Element
    text: str | None


class _OpenElements:
    def __init__(self):
        self._stack = [Element("")]
        self._names = Counter()

    @property
    def innermost(self) -> Element:
        return self._stack[-1]

    def open(self, name: str, attributes: str) -> Element:
        block = self.innermost.block
        if name in BLOCK_TAGS and (
            block == "p" or block == name and name in SIBLING_CLOSED_TAGS
        ):
            self.close(block)
        element = self.innermost.child(name, attributes)
        if name not in VOID_TAGS and not (
            name in IGNORED_TAGS and attributes.endswith("/")
        ):
            self._stack.append(element)
            self._names[name] += 1
        return element

    def close(self, name: str) -> Element | None:
        """Close the innermost open element with this name, if any, along with its descendants."""
        while self._names[name]:
            element = self._stack.pop()
            self._names[element.name] -= 1
            if element.name == name:
                return element
        return None


def tokenize(page: str) -> Iterator[Token]:
    """Yield the visible tags and text runs, with character references decoded. A `<br>` is emitted as a space."""
    open_elements = _OpenElements()
    block_index = 0
    position = 0
    for match in (*_MARKUP_PATTERN.finditer(page), None):
        text = page[position : match.start() if match else None]
        if text and not open_elements.innermost.skipped:
            yield Token(
                block_index,
                open_elements.innermost,
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text)),
            )
        position = match.end() if match else position
        if not match or not match["name"]:
            continue
        name = match["name"].lower()
        is_end_tag = bool(match["closing"])
        element = (
            open_elements.close(name)
            if is_end_tag
            else open_elements.open(name, match["attributes"])
        )
        block_index += name in BLOCK_TAGS and not is_end_tag
        if element and not element.skipped:
            yield Token(block_index, element, " " if name == "br" else None)
        block_index += name in BLOCK_TAGS and is_end_tag
