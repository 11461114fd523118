"""Extract visible text blocks and their markup features from an HTML page. Malformed markup is tolerated."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

UNMARKED, ARTICLE, FORM, FURNITURE = range(4)

# HTML tags grouped by purpose, and the class, id and role keywords that indicate boilerplate.
_HIDDEN_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd br hr figure figcaption caption".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "html head body main article section div header form fieldset table tr td th center details summary address".split()
)
_CLOSED_BY_SIBLING = frozenset("li dt dd td th tr".split())
_BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager masthead banner
    footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social
    notice cookie cookies consent alert popup modal dialog newsletter subscribe signup login search
    ad ads advert adverts advertisement advertising sponsor sponsored promo comment comments replies discussion
    """.split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_NAME = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")


class Block(NamedTuple):
    """A text block in the container with id ``box``, whose descendant containers have ids up to ``last_box``.

    ``slot`` is a hash of the block's ancestor containers, and is stable across pages with the same layout.
    """

    text: str
    zone: int
    slot: int
    is_links: bool
    is_headline: bool
    box: int
    last_box: int


class _Element(NamedTuple):
    tag: str
    zone: int
    slot: int
    box: int


def parse_blocks(page: str) -> list[Block]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(page, pos):
        parser.text(page[pos : markup.start()])
        closing, tag, attributes = markup.groups("")
        tag, pos = tag.lower(), markup.end()
        if closing:
            parser.close(tag)
        elif tag in _HIDDEN_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}\b|\Z", re.IGNORECASE).search(page, pos)
            pos = end_tag.start()
        elif tag:
            parser.open(tag, attributes)
    parser.text(page[pos:])
    return parser.finish()


class _BlockParser:
    def __init__(self) -> None:
        self._blocks: list[tuple] = []
        self._open = [_Element("", UNMARKED, 0, 0)]
        self._boxes, self._last_box = 0, {}
        self._depth: Counter[str] = Counter()
        self._runs: list[tuple[str, _Element, bool]] = []

    def text(self, run: str) -> None:
        if run:
            self._runs.append(
                (_decode_entities(run), self._open[-1], self._depth["a"] > 0)
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            if tag != "br":
                self.close("p")
            if tag in _CLOSED_BY_SIBLING and self._open[-1].tag == tag:
                self.close(tag)
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attrs = (
            {
                name: "".join(value)
                for name, *value in _ATTRIBUTE.findall(attributes.lower())
            }
            if attributes
            else {}
        )
        path_hash, container_id = parent.slot, parent.box
        if tag in _CONTAINER_TAGS:
            self._boxes = container_id = self._boxes + 1
            selector = re.sub(
                r"\d+", "", f"{tag}.{attrs.get('class', '')}#{attrs.get('id', '')}"
            )
            path_hash = zlib.crc32(selector.encode(), path_hash)
        self._open.append(
            _Element(
                tag, _classify_zone(tag, attrs, parent.zone), path_hash, container_id
            )
        )
        self._depth[tag] += 1

    def close(self, tag: str) -> None:
        while self._depth[tag]:
            closed = self._open.pop()
            if closed.tag in _PARAGRAPH_TAGS or closed.tag in _CONTAINER_TAGS:
                self._end_block()
            if closed.tag in _CONTAINER_TAGS:
                self._last_box[closed.box] = self._boxes
            self._depth[closed.tag] -= 1
            if closed.tag == tag:
                break

    def finish(self) -> list[Block]:
        self._end_block()
        return [
            Block(*block, self._last_box.get(block[-1], self._boxes))
            for block in self._blocks
        ]

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        text_elements = [element for run, element, _ in runs if run.strip()]
        if text_elements:
            # Drop inline boilerplate, such as a button, without splitting the line.
            primary = min(text_elements, key=lambda element: element.zone)
            runs = [
                (run, is_link)
                for run, element, is_link in runs
                if element.zone <= max(primary.zone, ARTICLE)
            ]
            text = " ".join("".join(run for run, _ in runs).split())
            link_chars = sum(len(run.strip()) for run, is_link in runs if is_link)
            is_headline = self._depth["h1"] > 0
            self._blocks.append(
                (
                    text,
                    primary.zone,
                    primary.slot,
                    2 * link_chars > len(text),
                    is_headline,
                    primary.box,
                )
            )


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    names: set[str] = set()
    if attributes and tag not in ("html", "body", "main"):
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = set(re.findall("[a-z]+", _STATE_NAME.sub("", attribute_text)))
        if "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style", "")):
            return FURNITURE
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE if parent_zone == ARTICLE else UNMARKED
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or tag == "button"
        or not names.isdisjoint(_BOILERPLATE_NAMES)
    ):
        return FURNITURE
    if tag == "article" or "articlebody" in names:
        return ARTICLE
    if (
        parent_zone != ARTICLE
        and (tag == "header" or "header" in names)
        and names.isdisjoint(("article", "entry", "post"))
    ):
        return FURNITURE
    return FORM if tag == "form" else parent_zone


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Numeric references are truncated first, as Python rejects ints with thousands of digits."""
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
