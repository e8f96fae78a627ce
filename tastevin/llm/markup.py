"""Parse HTML, even if malformed, into a well-nested stream of block elements and text blocks."""

import html
import re
import zlib
from collections.abc import Set
from itertools import groupby
from operator import attrgetter

from tastevin.llm.wrappers import TEXT, Term, make_element, make_repetition

# Symbol suffix for elements whose markup identifies them as boilerplate.
ASIDE = "!"
# Terms are traversed recursively. To limit depth, elements between these outer and inner levels
# are unwrapped unless they add a semantic marker.
_OUTER_LEVELS, _INNER_LEVELS = 60, 30

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {TEXT, "p", "pre", "blockquote", "ul", "ol", "dl", "figure"}
_CONTENT_TAGS = PROSE_TAGS | {"main", "article"}
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rb ruby s samp small"
    " span strike strong sub sup time tt u var".split()
)
# Void elements, and elements that are implicit in every page.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    **dict.fromkeys(HEADINGS, (HEADINGS, {"table"})),
}
_REPEATABLE_TAGS = frozenset(("p", "li", "option"))

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_ASIDE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template"
    " video".split()
)
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer foot"
    " footer header masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo related replies reply search share sharing side sidebar social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
# A class such as has-sidebar describes the surrounding layout or the topic, not the element.
_QUALIFIER = re.compile(r"(?:has|with|without|no|tag|category)[-_]")

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# These are not valid code points, and the longest would exceed Python's int parsing limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")


def parse_page(source: str | None, numbered: bool = False) -> tuple[Term, list[str]]:
    """Return a page's wrapper and text blocks, with entities decoded and whitespace normalized.

    With ``numbered``, each text term stores its block index. Elements without text are dropped.
    Boilerplate, article and prose markers are preserved at any depth.
    """
    page = _PageBuilder()
    tokens = _TOKEN.split(source or "")
    for text, slash, tag, attributes in zip(
        *(tokens[start::5] for start in (0, 2, 3, 4))
    ):
        if text:
            page.add_text(text)
        if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
            page.end(tag) if slash else page.start(tag, attributes)
    page.add_text(tokens[-1])
    root = page.finish()
    longest_block_hash = _hash(max(page.blocks, key=len, default=""))

    def build_term(node: _Element | int) -> Term:
        if isinstance(node, int):
            block = page.blocks[node]
            link_chars = page.link_chars[node]
            block_indices = (node,) if numbered else ()
            return Term(
                TEXT,
                (),
                False,
                False,
                1,
                1,
                len(block),
                link_chars,
                _hash(block),
                longest_block_hash,
                block_indices,
            )
        children = [
            term for child in node.children if (term := build_term(child)).chars
        ]
        symbol = f"{node.tag}.{node.name}{ASIDE * node.aside}".removesuffix(".")
        return make_element(
            symbol,
            _collapse_repeated_items(children) if len(children) > 1 else children,
        )

    return build_term(root), page.blocks


class _Element:
    __slots__ = ("aside", "children", "levels", "name", "tag")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.name = ""
        self.aside = tag in _ASIDE_TAGS
        self.children = []
        self.levels = 0
        if attributes:
            self._read(dict(_ATTRIBUTE.findall(attributes.lower())))

    @property
    def marks(self) -> Set[str]:
        """The element's semantic markers. Headers get their own because they can hold the title."""
        if self.aside:
            return {"header" if "header" in f"{self.tag}.{self.name}" else ASIDE}
        return _CONTENT_TAGS & {self.tag}

    @property
    def only_wraps(self) -> bool:
        """Whether the element has no semantic markers and its only child is another element."""
        return not self.marks and [type(child) for child in self.children] == [_Element]

    def _read(self, attributes: dict[str, str]) -> None:
        names = " ".join(
            attributes.get(key, "").strip("\"'") for key in ("class", "id", "role")
        )
        for name in names.split():
            words = re.findall("[a-z]+", name)
            self.name = self.name or "-".join(words)
            self.aside |= not _ASIDE_WORDS.isdisjoint(words) and not _QUALIFIER.match(
                name
            )
        style = attributes.get("style", "").replace(" ", "")
        self.aside |= "hidden" in attributes or "display:none" in style


class _PageBuilder:
    """Builds the element tree, tracking open elements and text since the last block boundary."""

    def __init__(self):
        self.open = [_Element("page")]
        self.blocks = []
        self.link_chars = []
        self.pieces = []
        self.linked = 0
        self.in_link = False
        # To avoid stack scans, track each tag's open depths and how many outer elements are layout.
        self.depths: dict[str, list[int]] = {}
        self.acquitted = self.deepest = 0

    def finish(self) -> _Element:
        """Finalize the tree and return its root element."""
        self.end_block()
        if self.deepest >= _OUTER_LEVELS:
            _prune_and_set_heights(self.open[0])
            _unwrap_deep_elements(self.open[0])
        return self.open[0]

    def add_text(self, text: str) -> None:
        self.pieces.append(
            text := html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
        )
        self.linked += len(text) * self.in_link

    def end_block(self) -> None:
        if self.pieces and (block := " ".join("".join(self.pieces).split())):
            self.open[-1].children.append(len(self.blocks))
            self.blocks.append(block)
            self.link_chars.append(min(self.linked, len(block)))
        self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
            return
        node = _Element(tag, attributes)
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        if tag in _INLINE_TAGS and not node.aside and tag != self.open[-1].tag:
            return
        self.end_block()
        if tag not in _INLINE_TAGS and self.open[-1].tag == "p":
            self._close({"p"})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag != "hr" and not attributes.endswith("/"):
            self.depths.setdefault(tag, []).append(len(self.open))
            self.deepest = max(self.deepest, len(self.open))
            self.open[-1].children.append(node)
            self.open.append(node)
            if tag in ("main", "article", "h1"):
                self._acquit_surroundings(tag)

    def end(self, tag: str) -> None:
        if tag == "a" or tag not in _INLINE_TAGS:
            self.in_link = False
        if tag not in _INLINE_TAGS:
            self.end_block()
        self._close({tag})

    def _close(self, tags: Set[str], scope_tags: Set[str] = frozenset()) -> None:
        """Close the innermost in-scope element matching ``tags``, along with its descendants."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            self.end_block()
            while len(self.open) > depth:
                self.depths[self.open.pop().tag].pop()
            self.acquitted = min(self.acquitted, depth)

    def _innermost(self, tags: Set[str]) -> int:
        depth = 0
        for tag in tags:
            if (depths := self.depths.get(tag)) and depths[-1] > depth:
                depth = depths[-1]
        return depth

    def _acquit_surroundings(self, tag: str) -> None:
        """Treat ancestors of the main content as layout, even if attributes suggest boilerplate."""
        landmark = "main" if tag == "main" else "article" if tag == "h1" else None
        if depths := self.depths.get(landmark):
            for node in self.open[self.acquitted : depths[0] + 1]:
                node.aside &= node.tag in _ASIDE_TAGS
            self.acquitted = max(self.acquitted, depths[0] + 1)
        for depth in reversed(self.depths.get("form", ())):
            if not self.open[depth].aside:
                break
            self.open[depth].aside = False


def _prune_and_set_heights(root: _Element) -> None:
    """Drop elements without text and compute subtree heights, ignoring redundant containers."""
    nodes = [root]
    for node in nodes:
        nodes += [child for child in node.children if isinstance(child, _Element)]
    for node in reversed(nodes):
        node.children = [
            child for child in node.children if isinstance(child, int) or child.children
        ]
        child_heights = (
            child.levels for child in node.children if isinstance(child, _Element)
        )
        node.levels = max(child_heights, default=0) + (not node.only_wraps)


def _unwrap_deep_elements(root: _Element) -> None:
    """Below the outer levels, unwrap redundant containers and tall elements with no new marker."""
    stack = [(root, 1, frozenset())]
    while stack:
        node, depth, markers = stack.pop()
        pending_children, node.children = node.children[::-1], []
        while pending_children:
            if isinstance(child := pending_children.pop(), _Element):
                if depth < _OUTER_LEVELS:
                    stack.append((child, depth + 1, markers))
                elif child.only_wraps or (
                    child.levels > _INNER_LEVELS and child.marks <= markers
                ):
                    pending_children += reversed(child.children)
                    continue
                else:
                    stack.append((child, depth + 1, markers | child.marks))
            node.children.append(child)


def _collapse_repeated_items(terms: list[Term]) -> list[Term]:
    """Collapse runs of paragraphs or list items, known to repeat without comparing pages."""
    collapsed = []
    for _, group in groupby(terms, attrgetter("symbol")):
        run = list(group)
        collapsed += (
            [make_repetition(run)]
            if len(run) > 1 and run[0].tag in _REPEATABLE_TAGS
            else run
        )
    return collapsed


def _hash(text: str) -> int:
    return zlib.crc32(text.encode())
