"""Tokenize an HTML page into a flat list of tags and text runs, each linked to its enclosing element.

Parsing is lenient, as in a browser: elements may be left unclosed, and unmatched end tags are ignored.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

# HTML tags by category.
RAW_TEXT_TAGS = frozenset(
    [
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "noembed",
        "noframes",
    ]
)
VOID_TAGS = frozenset(
    [
        "area",
        "base",
        "br",
        "col",
        "embed",
        "hr",
        "img",
        "input",
        "link",
        "meta",
        "param",
        "source",
        "track",
        "wbr",
    ]
)
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
TEXT_BLOCK_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
    "figcaption",
}
CONTAINER_TAGS = frozenset(
    [
        "html",
        "head",
        "body",
        "main",
        "article",
        "section",
        "div",
        "center",
        "header",
        "footer",
        "nav",
        "aside",
        "menu",
        "form",
        "fieldset",
        "address",
        "details",
        "summary",
        "dialog",
        "hgroup",
        "table",
        "caption",
        "thead",
        "tbody",
        "tfoot",
        "tr",
        "td",
        "th",
    ]
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS | {"br", "hr"}

# Tags and ARIA roles that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    [
        "nav",
        "aside",
        "footer",
        "menu",
        "form",
        "dialog",
        "button",
        "select",
        "label",
        "template",
        "svg",
        "object",
    ]
)
BOILERPLATE_ROLES = frozenset(
    [
        "navigation",
        "banner",
        "contentinfo",
        "complementary",
        "search",
        "form",
        "menu",
        "dialog",
        "alert",
        "alertdialog",
    ]
)
# Class and id keywords that suggest boilerplate. The ambiguous ones are also used for parts of articles.
BOILERPLATE_KEYWORDS = frozenset(
    [
        "nav",
        "navbar",
        "navigation",
        "menu",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "masthead",
        "topbar",
        "footer",
        "foot",
        "copyright",
        "sidebar",
        "aside",
        "widget",
        "notice",
        "cookie",
        "cookies",
        "consent",
        "banner",
        "popup",
        "modal",
        "newsletter",
        "subscribe",
        "login",
        "ad",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "sponsor",
        "sponsored",
        "promo",
        "comment",
        "comments",
        "reply",
        "replies",
    ]
)
AMBIGUOUS_KEYWORDS = frozenset(["related", "share", "sharing", "social", "discussion"])
# Classes containing one of these words describe an element's state or category, not its role.
_MODIFIER_KEYWORDS = frozenset(
    ["has", "no", "with", "without", "open", "closed", "tag", "category"]
)

# Minimum link count and maximum average words per link for a links-only element to count as a menu.
_MENU_LINKS, _MENU_LABEL_WORDS = 5, 4
# Minimum number of paragraph words for a block without a heading to override a boilerplate hint.
_SHORT_TEXT_WORDS = 25

# Open elements that a start tag implicitly closes, as in "<li>one<li>two". Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Used to truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the tokens from ``start`` (inclusive) to ``end`` (exclusive)."""

    name: str
    parent: "Element | None"
    attributes: dict[str, str]
    start: int
    end: int = 0
    block: "Element | None" = None
    container: "Element | None" = None
    in_link: bool = False
    in_article: bool = False
    furniture: bool = False
    in_menu: bool = False
    hint: str = ""
    holds_title: bool = False
    n_words: int = 0
    n_links: int = 0
    linked_words: int = 0
    heading_words: int = 0
    paragraph_words: int = 0

    @property
    def is_article(self) -> bool:
        """Whether the markup declares this element an article or the page's main content."""
        article_markers = {self.name, self.attributes.get("role")} & {"article", "main"}
        return bool(article_markers) or self.attributes.get("itemprop") == "articleBody"

    @property
    def is_declared_furniture(self) -> bool:
        """Whether the element's own tag, role or style marks it as hidden or as boilerplate."""
        if self.name in BOILERPLATE_TAGS or (
            self.name == "header" and not self.in_article
        ):
            return True
        attrs = self.attributes
        if not attrs or self.name in ("html", "body", "main"):
            return False
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        return is_hidden or attrs.get("role") in BOILERPLATE_ROLES

    @property
    def is_menu(self) -> bool:
        """Whether the element contains only a list of short links."""
        is_all_links = self.n_links >= _MENU_LINKS and self.linked_words == self.n_words
        return is_all_links and self.n_words <= _MENU_LABEL_WORDS * self.n_links

    @property
    def lacks_prose(self) -> bool:
        """Whether this is a block that is mostly links, or that has no heading and too little paragraph text."""
        min_words = _SHORT_TEXT_WORDS if self.hint in BOILERPLATE_KEYWORDS else 1
        is_too_short = not self.heading_words and self.paragraph_words < min_words
        return self is self.block and (
            is_too_short or 2 * self.linked_words > self.n_words
        )

    def own_hint(self) -> str:
        """Return the first boilerplate or ambiguous keyword in the element's classes and id, or an empty string."""
        if not self.attributes or self.name in HEADING_TAGS or self.block.name == "pre":
            return ""
        for (
            name
        ) in f"{self.attributes.get('class', '')} {self.attributes.get('id', '')}".split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            if (
                keywords := words & BOILERPLATE_KEYWORDS or words & AMBIGUOUS_KEYWORDS
            ) and not words & _MODIFIER_KEYWORDS:
                return min(keywords)
        return ""


@dataclass(slots=True)
class Token:
    """A start or end ``tag`` of ``element``, or a run of decoded ``text`` directly inside it."""

    element: Element
    tag: str = ""
    text: str = ""
    n_words: int = 0


def _lex_html(markup: str) -> Iterator[str | tuple[bool, str, str]]:
    """Yield text runs, and tags as (is_end_tag, name, attributes). Skip comments and raw text elements such as scripts."""
    position = 0
    while match := _MARKUP.search(markup, position):
        if match.start() > position:
            yield markup[position : match.start()]
        position = match.end()
        slash, name, attributes = match.groups()
        if not name:
            continue
        if (name := name.lower()) not in RAW_TEXT_TAGS:
            yield bool(slash), name, attributes
        elif not slash and not attributes.endswith("/"):
            position = _RAW_TEXT_END[name].search(markup, position).end()
    if position < len(markup):
        yield markup[position:]


class Page:
    """A parsed HTML page, with its ``tokens`` and ``elements`` in document order."""

    def __init__(self, markup: str):
        self._current = root = Element("", None, {}, 0)
        root.block = root.container = root
        self.tokens: list[Token] = []
        self.elements = [root]
        self._open: dict[str, list[Element]] = defaultdict(list)
        for lexeme in _lex_html(markup):
            if isinstance(lexeme, str):
                self._text(html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", lexeme)))
            elif lexeme[0]:
                self._end(lexeme[1])
            else:
                self._start(*lexeme[1:])
        while self._current is not root:
            self._close()
        root.end = len(self.tokens)
        self._mark_furniture()

    def _text(self, text: str) -> None:
        element = self._current
        n_words = len(text.split())
        self.tokens.append(Token(element, text=text, n_words=n_words))
        element.n_words += n_words
        if element.in_link:
            element.linked_words += n_words
        elif element.block.name in HEADING_TAGS:
            element.heading_words += n_words
        elif element.block is not element.container:
            element.paragraph_words += n_words

    def _start(self, name: str, attribute_text: str) -> None:
        while (
            name in BLOCK_TAGS
            and name != "br"
            and self._current.block.name in ("p", *_IMPLIED_END_TAGS.get(name, ()))
        ):
            self._end(self._current.block.name)
        if name == "a":
            self._end("a")
        parent = self._current
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attribute_text)
        }
        self._current = element = Element(name, parent, attributes, len(self.tokens))
        element.block = element if name in BLOCK_TAGS else parent.block
        element.container = element if name in CONTAINER_TAGS else parent.container
        element.in_link = parent.in_link or (name == "a" and "href" in attributes)
        element.in_article = parent.in_article or element.is_article
        element.holds_title = name in ("h1", "main")
        self.elements.append(element)
        self.tokens.append(Token(element, name))
        self._open[name].append(element)
        if name in VOID_TAGS or (
            attribute_text.endswith("/") and name not in BLOCK_TAGS and name != "a"
        ):
            self._close()

    def _end(self, name: str) -> None:
        """Close the innermost open element with this name and its descendants. Inline end tags never close a block."""
        if not self._open[name]:
            if name in ("p", "br"):
                self.tokens.append(Token(self._current, name))
            return
        is_inline = name not in BLOCK_TAGS and name not in BOILERPLATE_TAGS
        if is_inline and self._open[name][-1].block is not self._current.block:
            return
        while self._current.name != name:
            self._close()
        self.tokens.append(Token(self._current, name))
        self._close()

    def _close(self) -> None:
        element, self._current = self._current, self._current.parent
        element.end = len(self.tokens)
        parent = element.parent
        parent.n_words += element.n_words
        parent.n_links += element.n_links + (element.name == "a")
        parent.linked_words += element.linked_words
        parent.heading_words += element.heading_words
        parent.paragraph_words += element.paragraph_words
        parent.holds_title |= element.holds_title
        self._open[element.name].pop()

    def _mark_furniture(self) -> None:
        """Flag boilerplate. A hint alone is not enough, and page wrappers (with the title and most words) are exempt."""
        root, *descendants = self.elements
        for element in descendants:
            element.hint, element.in_menu = (
                element.own_hint(),
                element.parent.in_menu or element.is_menu,
            )
            wraps_page = element.holds_title and 2 * element.n_words > root.n_words
            is_hint_confirmed = (
                bool(element.hint)
                and element.lacks_prose
                and element.n_words < root.n_words
            )
            is_boilerplate = not wraps_page and (
                element.is_declared_furniture or is_hint_confirmed
            )
            element.furniture = element.parent.furniture or is_boilerplate
