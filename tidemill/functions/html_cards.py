"""Read product cards out of a rendered search-result page.

This is the only per-row Python in the listing job: one pass over each page,
emitting the raw text of each card's fields. All cleaning happens afterwards in
Spark expressions. Plain markup, such as browsers write it out, is cut into tags by
one pattern. A page with anything else in it goes through the standard library's parser.

Matching rules:

* a card is a ``div`` whose class attribute contains the card word;
* a field is the first element inside the card with the given tag whose whole
  class attribute equals the selector text exactly;
* rating and sales texts are read from each rating block, in order;
* text is all descendant text with entities decoded, untrimmed; markup inside
  ``script``, ``style`` and comments is never seen as elements.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Selectors of the stored result pages: (tag, class text). The card selector is
# matched as one word of the class attribute, all others as the whole attribute.
DEFAULT_SELECTORS = {
    "card": ("div", "css-54k5sq"),
    "name": ("div", "prd_link-product-name css-3um8ox"),
    "struck_price": ("div", "prd_label-product-slash-price css-xfl72w"),
    "shown_price": ("div", "prd_link-product-price css-h66vau"),
    "shop_loc": ("span", "prd_link-shop-loc css-1kdc32b flip"),
    "shop_name": ("span", "prd_link-shop-name css-1kdc32b flip"),
    "rating_block": ("div", "prd_shop-rating-average-and-label css-26zmlj"),
    "rating": ("span", "prd_rating-average-text css-t70v7i"),
    "sales": ("span", "prd_label-integrity css-1sgek4h"),
}

CARD_FIELDS = ("name", "shown_price", "struck_price", "shop_loc", "shop_name")

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)


# A tag in plain markup: an end tag's name, or a start tag's name, attributes in double quotes and closing slash.
_TAG = re.compile(r'<(?:/([a-zA-Z][a-zA-Z0-9]*)\s*|([a-zA-Z][a-zA-Z0-9]*)((?:\s+[a-zA-Z][-a-zA-Z0-9:]*(?:="[^"]*")?)*)\s*(/?))>')
_ATTRIBUTE = re.compile(r'\s([a-zA-Z][-a-zA-Z0-9:]*)(?:="([^"]*)")?')
_DOCTYPE = re.compile(r"<!doctype html>", re.IGNORECASE)
# Elements whose content is text whatever it looks like; the first two are read here.
_RAW = frozenset("script style title textarea iframe noembed noframes noscript xmp plaintext svg math".split())


class _Card:
    """One card while the parser is inside it: its fields, and the texts being gathered."""

    def __init__(self):
        self.row: dict = {f: None for f in CARD_FIELDS} | {"ratings": [], "sales": []}
        self.block: dict | None = None
        self.texts: dict[str, list[str]] = {}


class _CardParser(HTMLParser):
    def __init__(self, selectors: dict):
        super().__init__(convert_charrefs=True)
        self.sel = selectors
        self.fields = {pair for name, pair in selectors.items() if name != "card"}
        self.cards: list[_Card] = []  # in the order of their start tags
        self.open: list[_Card] = []  # innermost last
        self.stack: list[tuple[str, str | None, _Card | None]] = []  # tag, what it is to which card

    def _role(self, tag: str, cls: str | None) -> str | None:
        """What an element is: a card, or a field or rating block of the innermost open card."""
        card_tag, card_word = self.sel["card"]
        if tag == card_tag and cls and card_word in cls.split():
            return "card"
        if not self.open:
            return None
        card = self.open[-1]
        free = [f for f in CARD_FIELDS if card.row[f] is None]
        if card.block is not None:
            free = [p for p in ("rating", "sales") if card.block[p] is None] + free
        else:
            free.append("rating_block")
        return next((f for f in free if self.sel[f] == (tag, cls) and f not in card.texts), None)

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        self._start(tag, next((value or "" for key, value in attrs if key == "class"), None))

    def _start(self, tag: str, cls: str | None):
        telling = cls and ((tag, cls) in self.fields or self.sel["card"][1] in cls)
        role = self._role(tag, cls) if telling else None
        if role == "card":
            self.open.append(_Card())
            self.cards.append(self.open[-1])
        elif role == "rating_block":
            self.open[-1].block = {"rating": None, "sales": None}
        elif role:
            self.open[-1].texts[role] = []
        self.stack.append((tag, role, self.open[-1] if role else None))

    def handle_startendtag(self, tag, attrs):
        """A self-closed element is there, with an empty text."""
        if tag not in VOID_ELEMENTS:
            self.handle_starttag(tag, attrs)
            self._close(*self.stack.pop()[1:])

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    self._close(*self.stack.pop()[1:])
                return

    def _close(self, role: str | None, card: _Card | None):
        if role == "card":
            self.open.remove(card)
        elif role == "rating_block":
            for part, rows in (("rating", "ratings"), ("sales", "sales")):
                if card.block[part] is not None:
                    card.row[rows].append(card.block[part])
            card.block = None
        elif role:
            target = card.block if role in ("rating", "sales") else card.row
            target[role] = "".join(card.texts.pop(role))

    def handle_data(self, data):
        for card in self.open:
            for text in card.texts.values():
                text.append(data)

    def read_plain(self, html: str) -> bool:
        """Read a page of plain markup. False, with the page read in part, where something else turns up."""
        at = 0
        while True:
            tag_at = html.find("<", at)
            if self.open and tag_at != at:
                self.handle_data(unescape(html[at : tag_at if tag_at >= 0 else None]))
            if tag_at < 0:
                return True
            found = _TAG.match(html, tag_at)
            if not found:
                if html.startswith("<!--", tag_at):
                    end = html.find("-->", tag_at + 4)
                    if end < 0 or html[tag_at + 4] in ">-" or "--!>" in html[tag_at:end]:
                        return False
                    at = end + 3
                    continue
                found = _DOCTYPE.match(html, tag_at)
                if not found:
                    return False
                at = found.end()
                continue
            at = found.end()
            end_tag, tag, attributes, closed = found.groups()
            if end_tag:
                self.handle_endtag(end_tag.lower())
                continue
            tag = tag.lower()
            if tag in VOID_ELEMENTS:
                continue
            cls = None
            if "class" in attributes.lower():
                cls = next((unescape(value) for key, value in _ATTRIBUTE.findall(attributes) if key.lower() == "class"), None)
            self._start(tag, cls)
            if closed:
                self._close(*self.stack.pop()[1:])
            if tag in _RAW:
                end = html.find("</", at)
                if tag in ("script", "style"):
                    end = html.find(f"</{tag}>", at)
                    if self.open or closed or end < 0 or f"</{tag}" in html[at:end].lower():
                        return False
                    at = end
                elif tag != "title" or closed or end != html.find("<", at) or not html.startswith("</title>", end):
                    return False

    def finish(self) -> list[dict]:
        self.close()
        while self.stack:
            self._close(*self.stack.pop()[1:])
        return [card.row for card in self.cards]


def extract_cards(html: str | None, selectors: dict | None = None) -> list[dict]:
    """All product cards of one page in document order, each a dict of raw field texts.

    Absent fields are ``None``; ``ratings`` and ``sales`` are lists holding one
    entry per rating block that has that text.
    """
    if not html:
        return []
    parser = _CardParser(selectors or DEFAULT_SELECTORS)
    if not parser.read_plain(html):
        parser = _CardParser(selectors or DEFAULT_SELECTORS)
        parser.feed(html)
    return parser.finish()
