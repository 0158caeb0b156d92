"""Parse HTML pages into a single flat forest of block elements and text blocks."""

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from enum import IntFlag, auto
from functools import lru_cache

import numpy as np


class NodeHint(IntFlag):
    """Semantic hints inferred from an element's tag or from keywords in its class, id or role."""

    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()
    MENU = auto()
    HEADER = auto()
    FOOTER = auto()
    ASIDE = auto()
    NOTICE = auto()
    FORM = auto()
    COMMENTS = auto()
    TITLE = auto()
    HEADING = auto()
    PARAGRAPH = auto()
    ITEM = auto()
    CELL = auto()
    EXHIBIT = auto()


BOILERPLATE_HINTS = (
    NodeHint.MENU
    | NodeHint.FOOTER
    | NodeHint.ASIDE
    | NodeHint.NOTICE
    | NodeHint.FORM
    | NodeHint.COMMENTS
)

_TAGS_BY_HINT = {
    NodeHint.ARTICLE: "article",
    NodeHint.MAIN: "main",
    NodeHint.MENU: "nav menu",
    NodeHint.HEADER: "header",
    NodeHint.FOOTER: "footer",
    NodeHint.ASIDE: "aside",
    NodeHint.NOTICE: "dialog",
    NodeHint.FORM: "form fieldset search",
    NodeHint.TITLE: "h1",
    NodeHint.HEADING: "h2 h3 h4 h5 h6",
    NodeHint.PARAGRAPH: "p",
    NodeHint.ITEM: "li dt dd",
    NodeHint.CELL: "td th",
    NodeHint.EXHIBIT: "blockquote pre figure figcaption caption",
    NodeHint(
        0
    ): "address center details div dl hgroup legend ol section summary table tbody tfoot thead tr ul",
}
# Attribute keywords that sites commonly use to label page sections.
ATTRIBUTE_KEYWORDS = {
    NodeHint.ARTICLE: "article post entry story",
    NodeHint.MAIN: "main primary",
    NodeHint.CONTENT: "content body text prose",
    NodeHint.MENU: "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager share sharing social "
    "tags toolbar links",
    NodeHint.HEADER: "header head masthead top topbar logo brand",
    NodeHint.FOOTER: "footer foot bottom copyright legal colophon contentinfo",
    NodeHint.ASIDE: "sidebar side aside rail widget widgets related recommended popular trending complementary",
    NodeHint.NOTICE: "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies "
    "consent gdpr notice alert popup modal overlay paywall",
    NodeHint.FORM: "form search newsletter subscribe signup login",
    NodeHint.COMMENTS: "comment comments reply replies respond responses discussion feedback",
}
_BLOCK_TAG_HINTS = {
    tag: hint.value for hint, tags in _TAGS_BY_HINT.items() for tag in tags.split()
}
_KEYWORD_HINTS = {
    word: hint.value
    for hint, words in ATTRIBUTE_KEYWORDS.items()
    for word in words.split()
}
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_FORM_FIELD_TAGS = frozenset("button input select".split())
_VOID_OR_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]) (?![^<>]*/>) .*? (?:</\1\s*>|\Z)
           | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class DomForest:
    """DOM nodes of multiple pages, stored as arrays in document order. Node ``i``'s subtree is ``[i, end[i])``.

    Leaves with ``text`` hold the content between block boundaries and line breaks, with character
    references decoded and whitespace collapsed. Content a browser would not render is omitted. Unclosed
    and unmatched tags are tolerated, and parsing is linear in page length regardless of nesting depth.
    """

    def __init__(self, pages: Iterable[str]):
        self._rows: list[list[int]] = []
        self.text: list[str] = []
        roots = [self._read(page) for page in pages]
        columns = np.array(self._rows, np.int64).T
        self.parent, self.end, self.tag_marks, self.word_marks, self.signature = (
            columns[:5]
        )
        self.fields, self.link_chars, self.inline_tags = columns[5:]
        self.chars = np.fromiter(map(len, self.text), np.int64)
        self.link_chars = np.minimum(self.link_chars, self.chars)
        self.roots = np.array(roots)
        self.page = np.repeat(np.arange(len(roots)), self.end[roots] - roots)
        del self._rows

    def __len__(self) -> int:
        return len(self.text)

    def marked(self, hints: NodeHint) -> np.ndarray:
        """Return a mask of the nodes whose tag or attributes match any of the hints."""
        return (self.tag_marks | self.word_marks) & hints.value != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(self) + 1)[:-1])

    def among_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        totals = np.bincount(self.parent, values, len(self))
        totals[self.roots] -= values[self.roots]
        return totals

    def joined(self, mask: np.ndarray) -> list[str]:
        """Join each page's text blocks selected by ``mask`` with newlines."""
        blocks = np.flatnonzero(mask & (self.chars > 0))
        blocks_by_page = np.split(blocks, np.searchsorted(blocks, self.roots[1:]))
        return [
            "\n".join([self.text[block] for block in page_blocks.tolist()])
            for page_blocks in blocks_by_page
        ]

    def _read(self, page: str) -> int:
        rows, texts, root = self._rows, self.text, len(self.text)
        rows.append([root, 0, 0, 0, 0, 0, 0, 0])
        texts.append("")
        # (tag, node index) for each open element; the index is None inside hidden content.
        stack: list[tuple[str, int | None]] = [("", root)]
        open_tags: dict[str, int] = defaultdict(int)
        text_buffer, in_link, link_chars, inline_tags = [], False, 0, 0

        def flush_text_block() -> None:
            nonlocal link_chars, inline_tags
            if text_buffer and (text := " ".join("".join(text_buffer).split())):
                parent = next(node for _, node in reversed(stack) if node is not None)
                rows.append(
                    [parent, len(rows) + 1, 0, 0, 0, 0, link_chars, inline_tags]
                )
                texts.append(text)
            text_buffer.clear()
            link_chars = inline_tags = 0

        def close_element() -> str:
            if (node := stack[-1][1]) is not None:
                flush_text_block()
                rows[node][1] = len(rows)
            open_tags[stack[-1][0]] -= 1
            return stack.pop()[0]

        parts = [None, None, None, *_MARKUP_PATTERN.split(page.removeprefix("\ufeff"))]
        for tag, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4]):
            tag = tag and tag.lower()
            if tag in ("br", "hr", "/br") or tag == "/p" and not open_tags["p"]:
                flush_text_block()
            elif tag and tag[0] == "/":
                in_link &= tag != "/a"
                if open_tags[tag[1:]]:
                    while close_element() != tag[1:]:
                        pass
            elif tag:
                is_block, is_hidden, is_link, metadata = _classify_element(
                    tag, attributes
                )
                while is_block and stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    close_element()
                parent = stack[-1][1]
                if tag in _FORM_FIELD_TAGS and parent is not None:
                    rows[parent][5] += 1
                if is_hidden or is_block and parent is None:
                    stack.append((tag, None))
                    open_tags[tag] += 1
                elif is_block:
                    flush_text_block()
                    stack.append((tag, len(rows)))
                    open_tags[tag] += 1
                    rows.append([parent, 0, *metadata, 0, 0, 0])
                    texts.append("")
                else:
                    in_link = is_link if tag == "a" else in_link
                    inline_tags += 1
            if text and stack[-1][1] is not None:
                text_buffer.append(_unescape_html(text) if "&" in text else text)
                link_chars += in_link and len(text.strip())
        while stack:
            close_element()
        return root


def _unescape_html(text: str) -> str:
    """Decode character references. Very long numeric references, which ``int`` can reject, become U+FFFD."""
    return html.unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))


@lru_cache(4096)
def _classify_element(
    tag: str, attributes: str
) -> tuple[bool, bool, bool, tuple[int, int, int]]:
    """Return ``(is_block, is_hidden, is_link, (tag hints, keyword hints, hash of tag and class))``."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    has_content = tag not in _VOID_OR_IGNORED_TAGS and not (
        tag not in _BLOCK_TAG_HINTS and attributes.endswith("/")
    )
    keyword_hints = 0
    for name in ("class", "id", "role", "itemprop"):
        for word in _NAME_PART_PATTERN.findall(attrs.get(name, "")):
            keyword_hints |= _KEYWORD_HINTS.get(word.lower(), 0)
    metadata = (
        _BLOCK_TAG_HINTS.get(tag, 0),
        keyword_hints,
        zlib.crc32(f"{tag} {attrs.get('class')}".encode()),
    )
    return (
        has_content and (tag in _BLOCK_TAG_HINTS or "-" in tag),
        has_content and is_hidden,
        "href" in attrs,
        metadata,
    )
