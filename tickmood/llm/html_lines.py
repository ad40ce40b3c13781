"""Split an HTML page into text lines and classify each by its markup. Malformed HTML is tolerated."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Block elements start a new line, prose elements are the blocks that hold body text, and void elements have no end tag.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset("""
    address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend
    main menu nav ol section summary table tbody tfoot thead tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags, ARIA roles and class or id tokens that identify boilerplate or article content.
BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer menu nav object select svg template".split()
)
BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply search share sharing sidebar signup social sponsor sponsored subscribe
    """.split())
ARTICLE_NAMES = frozenset("article main articlebody".split())

_CLOSED_BY_SIBLING = frozenset("a dd dt li td th".split())
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|itemprop|role|style", re.IGNORECASE)
_MAX_CACHED_ELEMENTS = 10_000

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Line(NamedTuple):
    """The ``text`` of one block and its markup-based classification."""

    text: str
    is_furniture: bool
    """Whether the line is boilerplate: in a menu, advert, form or similar, or outside the page's marked-up article."""
    is_prose: bool
    """Whether the line is a plain paragraph, heading or list item inside a marked-up article."""


class _Element(NamedTuple):
    tag: str
    furniture: bool = False
    form: bool = False
    article: bool = False
    prose: bool = False
    link: bool = False


_ELEMENT_CACHE: dict[tuple[str, str, _Element], _Element] = {}


def extract_text_lines(html: str | None) -> list[Line]:
    """Return the page's text blocks in document order, with character references decoded and whitespace collapsed."""
    blocks = _parse_blocks(html or "")
    content_elements = [element for _, element in blocks if not element.furniture]
    has_article = any(element.article for element in content_elements)
    # Some sites wrap the entire page in a single form.
    is_wrapped_in_form = all(element.form for element in content_elements)

    def is_boilerplate(element: _Element) -> bool:
        is_outside_content = not element.article and (has_article or element.link)
        return (
            element.furniture
            or is_outside_content
            or (element.form and not is_wrapped_in_form)
        )

    return [
        Line(text, is_boilerplate(element), element.prose) for text, element in blocks
    ]


def _parse_blocks(html: str) -> list[tuple[str, _Element]]:
    parser = _BlockParser()
    parts = iter(_MARKUP.split(html))
    parser.add_text(next(parts))
    for _, is_end_tag, tag, attributes, following_text in zip(*[parts] * 5):
        if is_end_tag:
            parser.end_element(tag.lower())
        elif tag:
            parser.start_element(tag.lower(), attributes)
        if following_text:
            parser.add_text(following_text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Collects a page's text ``blocks``, each paired with the innermost element that determines its classification."""

    def __init__(self):
        self.blocks: list[tuple[str, _Element]] = []
        self._pieces: list[tuple[str, _Element]] = []
        self._stack = [_Element("")]
        self._open_tags: dict[str, int] = defaultdict(int)
        self._after_break = False

    def add_text(self, text: str) -> None:
        self._pieces.append((unescape(text), self._stack[-1]))
        self._after_break &= text.isspace()

    def start_element(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> counts as whitespace; two in a row end the block.
            if self._after_break:
                self.end_block()
            self.add_text(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self.end_element("p")
        if tag == self._stack[-1].tag and tag in _CLOSED_BY_SIBLING:
            self.end_element(tag)
        if tag not in VOID_TAGS and not (
            tag in BOILERPLATE_TAGS and attributes.endswith("/")
        ):
            self._stack.append(_get_or_create_element(tag, attributes, self._stack[-1]))
            self._open_tags[tag] += 1

    def end_element(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed elements inside it."""
        if self._pieces and tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        pieces, self._pieces = self._pieces, []
        if len(pieces) == 1:
            text, block_element = pieces[0]
        else:
            # A block counts as a link or boilerplate only if all its text does. Inline boilerplate is dropped.
            text_elements = [element for text, element in pieces if text.strip()]
            block_element = min(
                text_elements,
                key=lambda element: (element.furniture, element.link),
                default=self._stack[-1],
            )
            text = "".join(
                text
                for text, element in pieces
                if element.furniture == block_element.furniture
            )
        if text := (
            text.strip()
            if "  " not in text and text.isprintable()
            else " ".join(text.split())
        ):
            self.blocks.append((text, block_element))


def _get_or_create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    """Return the element for a start tag. Most tags have no relevant attributes, so their few variants are cached."""
    if attributes and _RELEVANT_ATTRIBUTE.search(attributes):
        return _create_element(tag, attributes, parent)
    cache_key = tag, "href" if "href" in attributes.lower() else "", parent
    if (element := _ELEMENT_CACHE.get(cache_key)) is None:
        element = _create_element(*cache_key)
        if len(_ELEMENT_CACHE) < _MAX_CACHED_ELEMENTS:
            _ELEMENT_CACHE[cache_key] = element
    return element


def _create_element(tag: str, attribute_text: str, parent: _Element) -> _Element:
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text.lower())
    }
    names = set(
        re.findall(
            "[a-z]+",
            " ".join(attributes.get(name, "") for name in ("class", "id", "role")),
        )
    )
    opens_article = not ARTICLE_NAMES.isdisjoint(
        (tag, attributes.get("role"), attributes.get("itemprop"))
    )
    # Names like "has-sidebar" on wrapper elements describe the page layout, not the element's own role.
    describes_layout = tag in ("html", "body", "main") or not names.isdisjoint(
        ("has", "with", "no")
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or (not describes_layout and not names.isdisjoint(BOILERPLATE_NAMES))
        or (
            not describes_layout
            and not parent.article
            and (tag == "header" or "header" in names)
        )
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )
    in_article = parent.article or opens_article
    is_plain_text = opens_article or (tag in PROSE_TAGS and not names)
    return _Element(
        tag,
        furniture=parent.furniture or is_boilerplate,
        form=tag == "form" or (parent.form and not opens_article),
        article=in_article,
        prose=in_article and is_plain_text if tag in BLOCK_TAGS else parent.prose,
        link=parent.link or (tag == "a" and "href" in attributes),
    )
