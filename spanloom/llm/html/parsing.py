"""Parse an HTML page into template tokens: block elements and text blocks.

A token's key is a hash of its path from the root and, for text tokens, its content. Identical
markup under a different path therefore gets a different key.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Token kinds. Order matters: layout elements come first, then other elements, then text.
PAGE, ARTICLE, AREA, ELEMENT, TEXT, HEADING, HEADLINE = range(7)

# HTML elements, grouped by how they affect text extraction.
_AREA_TAGS = "div section main center td header footer nav aside form"
_OTHER_BLOCK_TAGS = (
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd menu pre blockquote figure figcaption table "
    "caption thead tbody tfoot tr th address details summary dialog fieldset legend"
)
_BLOCK_KINDS = {
    "article": ARTICLE,
    **dict.fromkeys(_AREA_TAGS.split(), AREA),
    **dict.fromkeys(_OTHER_BLOCK_TAGS.split(), ELEMENT),
}
_TEXT_KINDS = {"h1": HEADLINE, **dict.fromkeys(("h2", "h3", "h4", "h5", "h6"), HEADING)}
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
_SKIPPED_CONTENT_TAGS = frozenset(
    "button select label svg canvas object audio video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead "
    "footer foot contentinfo copyright sidebar side aside widget complementary related recommended "
    "cookie cookies consent gdpr notice alert modal popup dialog newsletter subscribe signup login "
    "share sharing social byline comment comments reply replies respond discussion".split()
)
# Names with these words (e.g. "has-sidebar") describe an element's context or topic, not its role.
_QUALIFIERS = frozenset("has with without no category tag topic".split())

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# A numeric character reference far outside Unicode, which may exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{99,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_LINK_TARGET = re.compile("href|onclick", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"\d[a-zA-Z]")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")


@dataclass
class Outline:
    """A page's tokens in document order. Token 0 is the page root and is its own parent.

    ``prose`` is the number of non-link characters in a text token. It is 0 for elements, menu
    entries, and text that the markup identifies as boilerplate.
    """

    keys: list[int]
    kinds: list[int]
    parents: list[int]
    prose: list[int]
    texts: dict[int, str] = field(default_factory=dict)

    def ends(self) -> list[int]:
        """Return the exclusive end index of each token's subtree."""
        ends = list(range(1, len(self.keys) + 1))
        for token in range(len(ends) - 1, 0, -1):
            parent = self.parents[token]
            ends[parent] = max(ends[parent], ends[token])
        return ends


def parse(html: str) -> Outline:
    """Parse any string as HTML in linear time.

    Missing end tags are inferred and unmatched ones are ignored. A single ``<br>`` is treated as
    whitespace, and two in a row end a text block.
    """
    parser = _OutlineParser()
    parts = _MARKUP.split(_OVERLONG_REFERENCE.sub("\ufffd", html))
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.read(text)
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.read(parts[-1])
    return parser.finish()


@dataclass
class _OpenElement:
    """An open element. ``block`` and ``token`` are the nearest block's depth and token index."""

    tag: str
    block: int
    token: int
    is_link: bool
    is_unread: bool


class _OutlineParser:
    def __init__(self) -> None:
        self._outline = Outline([0], [PAGE], [0], [0])
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._surrounding: set[int] = set()
        self._pieces: list[str] = []
        self._unlinked = 0
        self._after_break = False

    def read(self, raw_text: str) -> None:
        current = self._stack[-1]
        if current.is_unread:
            return
        text = unescape(raw_text)
        self._pieces.append(text)
        if visible_chars := len(text.strip()):
            self._after_break = False
            self._unlinked += (
                0 if current.is_link or not _has_word(text) else visible_chars
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            if self._after_break or tag == "hr":
                self._end_text()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_KINDS:
            self._open_block(tag, attributes)
        elif tag not in _IGNORED_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._open_inline(tag, attributes)

    def close(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in _BLOCK_KINDS and (depths or tag == "p"):
            self._end_text()
        if depths and (
            tag in _BLOCK_KINDS
            or tag in _SKIPPED_CONTENT_TAGS
            or depths[-1] > self._stack[-1].block
        ):
            self._pop_to(depths[-1])

    def finish(self) -> Outline:
        self._end_text()
        self._mute_surroundings()
        return self._outline

    def _open_inline(self, tag: str, attributes: str) -> None:
        _, keywords, is_hidden = _parse_attributes(attributes, self._block_tag())
        # Inside code, a class such as "comment" is only used for syntax highlighting.
        is_code = self._depths["pre"] or self._depths["code"]
        is_boilerplate = not (is_code or keywords.isdisjoint(_BOILERPLATE_WORDS))
        is_link = tag == "a" and bool(_LINK_TARGET.search(attributes))
        parent = self._stack[-1]
        is_skipped = is_hidden or is_boilerplate or tag in _SKIPPED_CONTENT_TAGS
        self._push(tag, parent.block, parent.token, is_skipped, is_link)

    def _open_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (parent := self._block_tag()) == "p"
            or parent in to_close
            or parent in _TEXT_KINDS
        ):
            self._pop_to(self._stack[-1].block)

        name, keywords, is_hidden = _parse_attributes(attributes, tag)
        token = self._add(f"<{tag} {name}", _BLOCK_KINDS[tag], 0)
        is_page_header = (tag == "header" or "header" in keywords) and not (
            self._depths["article"]
            or self._depths["main"]
            or keywords & {"article", "entry", "post"}
        )
        if is_page_header or tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS:
            self._surrounding.add(token)
        self._push(tag, len(self._stack), token, is_hidden, is_link=False)

    def _block_tag(self) -> str:
        return self._stack[self._stack[-1].block].tag

    def _push(
        self, tag: str, block: int, token: int, is_skipped: bool, is_link: bool
    ) -> None:
        parent = self._stack[-1]
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                block,
                token,
                parent.is_link or is_link,
                parent.is_unread or is_skipped,
            )
        )

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _add(self, label: str, kind: int, prose_chars: int) -> int:
        outline = self._outline
        parent = self._stack[-1].token
        outline.keys.append(xxhash.xxh3_64_intdigest(label, outline.keys[parent]) >> 1)
        outline.kinds.append(kind)
        outline.parents.append(parent)
        outline.prose.append(prose_chars)
        return len(outline.keys) - 1

    def _end_text(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            tag = self._block_tag()
            is_menu_entry = tag != "p" and tag not in _TEXT_KINDS and _has_word(text)
            chars = self._unlinked or int(not is_menu_entry)
            self._outline.texts[
                self._add(f" {text}", _TEXT_KINDS.get(tag, TEXT), chars)
            ] = text
        self._pieces, self._unlinked, self._after_break = [], 0, False

    def _mute_surroundings(self) -> None:
        """Zero the prose counts inside elements marked as boilerplate.

        Wrappers that contain the headline and most of the remaining prose are exempt.
        """
        outline = self._outline
        has_headline = [kind == HEADLINE for kind in outline.kinds]
        totals = [
            0 if is_headline else chars
            for chars, is_headline in zip(outline.prose, has_headline)
        ]
        for token in range(len(totals) - 1, 0, -1):
            totals[outline.parents[token]] += totals[token]
            has_headline[outline.parents[token]] |= has_headline[token]
        boilerplate = {
            token
            for token in self._surrounding
            if not (has_headline[token] and 4 * totals[token] > 3 * totals[0])
        }
        for token, parent in enumerate(outline.parents):
            if parent in boilerplate:
                boilerplate.add(token)
                outline.prose[token] = 0


def _has_word(text: str) -> bool:
    return any(map(str.isalnum, text))


def _parse_attributes(attributes: str, block_tag: str) -> tuple[str, set[str], bool]:
    """Return an element's path segment name, its descriptive keywords, and whether it is hidden.

    Heading ids are ignored because they are just anchors generated from the heading text.
    """
    if not attributes or not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", set(), False
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    keys = ("class", "role") if block_tag in _TEXT_KINDS else ("class", "id", "role")
    names = [name for key in keys for name in values.get(key, "").split()]
    keywords: set[str] = set()
    for name in names:
        name_words = {word.lower() for word in _NAME_WORD.findall(name)}
        if name_words.isdisjoint(_QUALIFIERS) and not _GENERATED_NAME.search(name):
            keywords |= name_words
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return _SERIAL_NUMBER.sub("", names[0]) if names else "", keywords, is_hidden
