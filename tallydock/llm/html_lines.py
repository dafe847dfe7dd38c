"""Parse HTML into lines of text and classify their enclosing elements as content or boilerplate."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

# Element kinds. The last four are increasingly strong boilerplate signals: a name that includes a word like
# "sidebar", a form, a name made up only of such words, and a tag like "nav" or a hidden element.
UNDECLARED, MAIN, ARTICLE, HINTED, FORM, NAMED, FURNITURE = range(7)

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|["'\s])/\Z""")
# End-tag patterns for elements whose content is neither parsed as markup nor rendered as text.
_NON_RENDERED_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript iframe noembed noframes".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
# Maps a start tag to the open elements it implicitly closes, provided only inline elements lie in between.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS - {"br"}, ("p",)),
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Words that commonly indicate boilerplate in class, id and role attributes.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe""".split()
)
# The subset that rarely appears in the name of a content section, even combined with other words.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement comment comments replies sponsored".split()
)
# Words that only describe position or container type, and are ignored when classifying a name.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container form icons inline item left links list main page
    panel post posts right section signup site slot stories thread top unit widget wrap wrapper""".split()
)
_HEADER_NAMES = ("header", "site-header", "topbar")
# Names like "has-sidebar" or "tag-social" describe the element's context or topic rather than its role.
_DESCRIPTIVE_WORDS = frozenset("category has no tag with without".split())
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


class Element(NamedTuple):
    """An HTML element enclosing some text. Elements are distinguished by identity.

    ``marks`` links to the nearest ancestor whose kind is not ``UNDECLARED``. The remaining fields summarize this
    element and its ancestors: ``doubt`` is the highest kind, ``is_content`` is whether any is an article or main
    element, ``block`` is the innermost block tag, and ``article`` is the 1-based index of the outermost article.
    """

    name: str
    kind: int = UNDECLARED
    marks: "Element | None" = None
    doubt: int = UNDECLARED
    is_content: bool = False
    block: str = ""
    article: int = 0

    def declaring(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first, skipping any that are ``UNDECLARED``."""
        element = self if self.kind else self.marks
        while element:
            yield element
            element = element.marks


class Line(NamedTuple):
    """A block's text, its innermost element, whether it contains only links, and its heading level (0 if none).

    ``joint`` is the number of ancestor elements shared with the previous line.
    """

    text: str
    element: Element
    is_link: bool
    heading: int
    joint: int


def read_lines(page: str) -> list[Line]:
    """Return the page's lines in order, with character references decoded and whitespace collapsed. Accepts any text."""
    parser = _LineParser()
    for text, name, is_end_tag, attributes in _tokenise_html(page):
        if text:
            parser.add_text(text)
        if name in _BLOCK_TAGS:
            parser.end_line()
        if is_end_tag:
            parser.close(name)
        elif name:
            parser.open(name, attributes)
    parser.end_line()
    return parser.lines


class _LineParser:
    """Tracks completed lines, the parts of the current line, and the stack of open elements."""

    def __init__(self):
        self.lines = []
        self._parts = []
        self._articles = count(1)
        self._stack = [Element("")]
        self._open_names = Counter()
        self._joint = 0

    def add_text(self, text: str) -> None:
        self._parts.append(
            Line(
                _unescape(text),
                self._stack[-1],
                self._open_names["a"] > 0,
                0,
                self._joint,
            )
        )

    def end_line(self) -> None:
        parts, self._parts = self._parts, []
        if not (nonblank := [part for part in parts if part.text.strip()]):
            return
        text = nonblank[0].text
        is_link = nonblank[0].is_link
        if len(nonblank) > 1:
            # Strip inline boilerplate, such as a share button or an ad inside a paragraph.
            max_kind = max(min(part.element.doubt for part in nonblank), HINTED)
            parts, nonblank = (
                [part for part in group if part.element.doubt <= max_kind]
                for group in (parts, nonblank)
            )
            is_link = any(part.is_link for part in nonblank) and all(
                part.is_link or _is_filler(part) for part in nonblank
            )
            text = "".join(part.text for part in parts)
        _, element, _, _, shared_depth = nonblank[0]
        self.lines.append(
            Line(
                " ".join(text.split()),
                element,
                is_link,
                _HEADING_LEVELS.get(element.block, 0),
                shared_depth,
            )
        )
        self._joint = len(self._stack)

    def open(self, name: str, attributes: str) -> None:
        while (
            name in _IMPLIED_END_TAGS
            and (open_block := self._stack[-1].block) in _IMPLIED_END_TAGS[name]
        ):
            self.close(open_block)
        if name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or not _SELF_CLOSING_PATTERN.search(attributes[-2:])
        ):
            self._stack.append(self._inside(self._stack[-1], name, attributes))
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost open element with this tag name, if any, along with its open descendants."""
        remaining = self._open_names[name] - 1
        while self._open_names[name] > remaining >= 0:
            self._open_names[self._stack.pop().name] -= 1
        self._joint = min(self._joint, len(self._stack))

    def _inside(self, parent: Element, name: str, attributes: str) -> Element:
        kind = _classify_element(name, attributes, parent.is_content)
        return Element(
            name,
            kind,
            parent if parent.kind else parent.marks,
            max(kind, parent.doubt),
            parent.is_content or kind in (MAIN, ARTICLE),
            name if name in _BLOCK_TAGS else parent.block,
            parent.article or (next(self._articles) if kind == ARTICLE else 0),
        )


def _tokenise_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding text, tag name, is end tag, attributes)`` for each tag. The name is empty for comments."""
    pos = 0
    while tag := _MARKUP_PATTERN.search(page, pos):
        slash, name, attributes = tag.groups("")
        name = name.lower()
        yield page[pos : tag.start()], name, bool(slash), attributes
        pos = tag.end()
        if (
            name in _NON_RENDERED_END_PATTERNS
            and not slash
            and not _SELF_CLOSING_PATTERN.search(attributes[-2:])
        ):
            pos = _NON_RENDERED_END_PATTERNS[name].search(page, pos).start()
    yield page[pos:], "", False, ""


def _unescape(text: str) -> str:
    # Python refuses to parse integers with thousands of digits. Truncate to eight, which is already out of range.
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
        if "&" in text
        else text
    )


def _is_filler(part: Line) -> bool:
    return not any(character.isalnum() for character in part.text)


def _classify_element(name: str, attributes: str, in_content: bool) -> int:
    if name in _BOILERPLATE_TAGS:
        return FURNITURE
    if (
        name in ("html", "body")
        or not attributes
        and name not in ("article", "form", "header", "main")
    ):
        return UNDECLARED
    attrs = {
        match[0]: "".join(match[1:])
        for match in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return FURNITURE
    kind = FORM if name == "form" else UNDECLARED
    for label in " ".join(
        [name, *(attrs.get(key, "") for key in ("class", "id", "role"))]
    ).split():
        words = {
            word for word in re.findall("[a-z0-9]+", label) if not word.isdigit()
        } - _LAYOUT_WORDS
        # A header inside an article holds the title, so it is not boilerplate.
        if (
            words
            and words <= _BOILERPLATE_WORDS
            or label in _HEADER_NAMES
            and not in_content
        ):
            return NAMED
        if _DESCRIPTIVE_WORDS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(
            words
        ):
            kind = max(
                kind, HINTED if _STRONG_BOILERPLATE_WORDS.isdisjoint(words) else NAMED
            )
    if name == "article" or attrs.get("itemprop") == "articlebody":
        return ARTICLE
    return MAIN if "main" in (name, attrs.get("role")) else kind
