"""Parse possibly malformed HTML into text blocks with their tag paths."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = frozenset(("article", "main"))

# HTML elements grouped by role: block-level, void (no content), non-text, and boilerplate around
# the main content.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Elements that sites use to wrap an entire page.
_WRAPPER_TAGS = frozenset(("div", "form"))
# Boilerplate markers allowed on a page wrapper, as in "sidebar-left" or "sticky-footer".
_WRAPPER_MARKERS = frozenset("footer form header menu nav side sidebar".split())
# Maximum non-boilerplate text outside a wrapper, as a fraction of the wrapper's own text.
_MAX_LOOSE_SHARE = 0.1
# Words in classes, ids and roles that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing side sidebar social sponsor sponsored subscribe toolbar
    widget""".split()
)
# A class such as "has-sidebar" describes the layout, not the element.
_LAYOUT_WORDS = frozenset("category has no tag with without".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STRIP_DIGITS = str.maketrans("", "", "0123456789")
# Open elements that each start tag implicitly closes, because their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class TagPath(NamedTuple):
    """A path of block elements from the root, stored as its parent path's id and its last element."""

    parent: int
    tag: str
    classes: str
    in_furniture: bool
    in_article: bool


class Block(NamedTuple):
    """A text block with its path id and the number of its characters that are inside links."""

    path: int
    text: str
    linked: int


@dataclass(slots=True)
class _Element:
    tag: str
    path: int
    block_depth: int
    embedded: bool
    unseen: bool
    in_link: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's distinct tag paths, parents first, and its text blocks in document order.

    Some sites wrap the whole page, including menus, in a form or a div such as "sidebar-left". These
    wrappers are not boilerplate, so a page that has one is parsed again with the wrapper exempted.
    """
    parser = _read(html, frozenset())
    if wrapper_ids := parser.page_frames():
        parser = _read(html, wrapper_ids)
    return parser.paths, parser.blocks


def _read(html: str, wrapper_ids: frozenset[int]) -> "_BlockReader":
    parser = _BlockReader(wrapper_ids)
    # Browsers treat an unknown marked section as a comment, but older HTMLParser versions raise.
    parser.feed(html.replace("<![", "<!?["))
    # If the page is truncated inside a tag or comment, don't flush the remainder as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser


class _BlockReader(HTMLParser):
    def __init__(self, wrapper_ids: frozenset[int]) -> None:
        super().__init__()
        self._frames = wrapper_ids
        self._signs: dict[int, set[str]] = {}
        self.paths = [TagPath(0, "", "", False, False)]
        self.blocks: list[Block] = []
        self._numbers: dict[tuple[int, str, str], int] = {}
        self._open = [_Element("", 0, 0, False, False, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._open[-1].embedded
        if is_block:
            self.end_block()
            while (
                block := self._innermost_block()
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(block.block_depth)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        names = _get_element_names(tag, attributes)
        is_embedded = parent.embedded or tag in _NON_TEXT_TAGS
        skip_text = parent.unseen or is_embedded or _is_hidden(attributes)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if is_block:
            path_id = self._path_below(parent.path, tag, names)
            block_depth = len(self._open)
        else:
            path_id = parent.path
            block_depth = parent.block_depth
            # Syntax-highlighted code also uses classes such as "comment".
            if names and not self._n_open["pre"] and not self._n_open["code"]:
                skip_text = skip_text or bool(
                    _find_boilerplate_markers(
                        tag, names, self.paths[path_id].in_article
                    )
                )
        self._open.append(
            _Element(tag, path_id, block_depth, is_embedded, skip_text, in_link)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].embedded:
            self.end_block()
        if not self._n_open[tag]:
            return
        # A misnested inline end tag must not close blocks opened after its start tag.
        stop_depth = (
            0
            if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
            else self._open[-1].block_depth
        )
        for depth in range(len(self._open) - 1, stop_depth, -1):
            if self._open[depth].tag == tag:
                if tag in _BLOCK_TAGS:
                    self.end_block()
                self._close_from(depth)
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if element.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0

    def page_frames(self) -> frozenset[int]:
        """Return the ids of paths that are marked as boilerplate but actually wrap the page.

        A wrapper around all the text must contain an h1 or nested boilerplate. One that excludes a
        footer or stray line must contain most of the text, an h1, and an article or nested boilerplate.
        """
        paths = self.paths
        content_blocks = [
            block for block in self.blocks if not paths[block.path].in_furniture
        ]
        if any(
            paths[block.path].in_article or paths[block.path].tag == "h1"
            for block in content_blocks
        ):
            return frozenset()
        content_length = sum(len(block.text) for block in content_blocks)
        text_lengths = self._held(
            (block.path, len(block.text)) for block in self.blocks
        )
        title_counts = self._held(
            (path_id, path.tag == "h1") for path_id, path in enumerate(paths)
        )
        boilerplate_counts = self._held(
            (path.parent, 0 < text_lengths[path_id] < text_lengths[0])
            for path_id, path in enumerate(paths)
            if path_id in self._signs
        )
        article_counts = self._held(
            (path_id, path.tag in ARTICLE_TAGS) for path_id, path in enumerate(paths)
        )

        def wraps_page(path_id: int) -> bool:
            if text_lengths[path_id] == text_lengths[0]:
                return title_counts[0] + boilerplate_counts[path_id] > 0
            return (
                self._signs[path_id] <= _WRAPPER_MARKERS
                and text_lengths[path_id]
                > max(text_lengths[0] / 2, content_length / _MAX_LOOSE_SHARE)
                and title_counts[path_id] > 0
                and article_counts[path_id] + boilerplate_counts[path_id] > 0
            )

        return frozenset(
            i for i in self._signs if paths[i].tag in _WRAPPER_TAGS and wraps_page(i)
        )

    def _held(self, path_values: Iterable[tuple[int, int]]) -> list[int]:
        """Sum the given values over each path and all its descendants."""
        totals = [0] * len(self.paths)
        for path_id, value in path_values:
            totals[path_id] += value
        for path_id in range(len(self.paths) - 1, 0, -1):
            totals[self.paths[path_id].parent] += totals[path_id]
        return totals

    def _innermost_block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._n_open[self._open.pop().tag] -= 1

    def _path_below(self, parent_id: int, tag: str, names: str) -> int:
        path_id = self._numbers.setdefault((parent_id, tag, names), len(self.paths))
        if path_id == len(self.paths):
            parent = self.paths[parent_id]
            markers = _find_boilerplate_markers(tag, names, parent.in_article)
            if markers and path_id not in self._frames:
                self._signs[path_id] = markers
            in_boilerplate = (
                parent.in_furniture or path_id in self._signs
            ) and tag != "main"
            in_article = parent.in_article or tag in ARTICLE_TAGS
            self.paths.append(
                TagPath(parent_id, tag, names, in_boilerplate, in_article)
            )
        return path_id


def _get_element_names(tag: str, attributes: dict[str, str | None]) -> str:
    """Join class, role and id, stripping digits. Skip a heading's id, which only repeats its text."""
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    return " ".join(filter(None, map(attributes.get, keys))).translate(_STRIP_DIGITS)


def _find_boilerplate_markers(tag: str, names: str, in_article: bool) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    for name in names.split():
        words = {word.lower() for word in _NAME_PART.findall(name)}
        if not words & _LAYOUT_WORDS:
            markers |= words & _BOILERPLATE_WORDS
    if in_article:
        markers.discard("header")
    return set() if tag in ("html", "body") else markers


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "")
    return "hidden" in attributes or "display:none" in style
