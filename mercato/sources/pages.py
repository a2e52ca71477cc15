"""Offers from stored competitor pages.

Pages are rows of a table (page_id, html, ...). A ``mapInPandas`` step parses
each page with the standard library's HTML parser and emits one row per
product card, with its title, price text and link. Prices and links are
then finished with native column expressions. Only the needed columns enter
the Python step, so the scan reads nothing else.

Two card layouts are supported:

* listing cards: each ``div[data-testid="product-card-content"]``; the title
  is its first ``h2`` (a placeholder when absent), the price its
  ``p[data-testid="price-value"]`` (null when absent), the link the ``href``
  of the nearest enclosing ``a`` (empty when there is none);
* search cards: each ``a[data-testid="product-card-container"]`` with an
  ``href``, an ``h2[data-testid="product-title"]`` and a price; cards
  missing any of these are skipped but still count for positions.

Only cards whose element closes are emitted, so a page cut off mid-way
yields the cards before the cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.prices import parse_brl
from mercato.functions.text import absolute_url

MISSING_TITLE = "Título indisponível"
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

CARD_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("title", T.StringType(), True),
        T.StructField("price_text", T.StringType(), True),
        T.StructField("href", T.StringType(), True),
    ]
)


def _has(attrs: dict, name: str, value: str) -> bool:
    return attrs.get(name) == value


class CardParser(HTMLParser):
    """Collects product cards of one page.

    ``card`` is a predicate on (tag, attrs) marking a card element; ``title``
    and ``price`` mark the title and price elements inside a card.
    """

    def __init__(self, card, title, price):
        super().__init__(convert_charrefs=True)
        self.is_card, self.is_title, self.is_price = card, title, price
        self.stack: list[tuple[str, dict]] = []
        self.cards: list[dict] = []
        self.open_cards: list[tuple[int, dict]] = []
        self.count = 0

    def handle_starttag(self, tag, attrs):
        a = {k: (v if v is not None else "") for k, v in attrs}
        if self.is_card(tag, a):
            self.count += 1
            link = None
            for t, at in reversed(self.stack):
                if t == "a":
                    link = at.get("href")
                    break
            card = {
                "position": self.count,
                "own_href": a.get("href") if tag == "a" else None,
                "enclosing_href": link,
                "title": None,
                "price": None,
                "_in_title": None,
                "_in_price": None,
            }
            self.open_cards.append((len(self.stack), card))
        if self.open_cards:
            _, card = self.open_cards[-1]
            if card["title"] is None and card["_in_title"] is None and self.is_title(tag, a):
                card["_in_title"] = len(self.stack)
                card["_title_parts"] = []
            if card["price"] is None and card["_in_price"] is None and self.is_price(tag, a):
                card["_in_price"] = len(self.stack)
                card["_price_parts"] = []
        if tag not in VOID_TAGS:
            self.stack.append((tag, a))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self._close_to(depth)
                return

    def _close_to(self, depth):
        while len(self.stack) > depth:
            level = len(self.stack) - 1
            for _, card in self.open_cards:
                if card["_in_title"] == level:
                    card["title"] = "".join(card.pop("_title_parts")).strip()
                    card["_in_title"] = -1
                if card["_in_price"] == level:
                    card["price"] = "".join(card.pop("_price_parts"))
                    card["_in_price"] = -1
            if self.open_cards and self.open_cards[-1][0] == level:
                _, card = self.open_cards.pop()
                self.cards.append(card)
            self.stack.pop()

    def handle_data(self, data):
        for _, card in self.open_cards:
            if card.get("_in_title") not in (None, -1):
                card["_title_parts"].append(data)
            if card.get("_in_price") not in (None, -1):
                card["_price_parts"].append(data)


def _listing_parser():
    return CardParser(
        card=lambda t, a: t == "div" and _has(a, "data-testid", "product-card-content"),
        title=lambda t, a: t == "h2",
        price=lambda t, a: t == "p" and _has(a, "data-testid", "price-value"),
    )


def _search_parser():
    return CardParser(
        card=lambda t, a: t == "a" and _has(a, "data-testid", "product-card-container"),
        title=lambda t, a: t == "h2" and _has(a, "data-testid", "product-title"),
        price=lambda t, a: t == "p" and _has(a, "data-testid", "price-value"),
    )


def parse_cards(html: str | None, layout: str) -> list[dict]:
    """Cards of one page, in page order."""
    if not html:
        return []
    parser = _listing_parser() if layout == "listing" else _search_parser()
    parser.feed(html)
    cards = sorted(parser.cards, key=lambda c: c["position"])
    out = []
    for c in cards:
        if layout == "listing":
            out.append(
                {
                    "position": c["position"],
                    "title": c["title"] if c["title"] is not None else MISSING_TITLE,
                    "price_text": c["price"],
                    "href": c["enclosing_href"] if c["enclosing_href"] is not None else "",
                }
            )
        elif c["own_href"] is not None and c["title"] is not None and c["price"] is not None:
            out.append({"position": c["position"], "title": c["title"], "price_text": c["price"], "href": c["own_href"]})
    return out


def _card_rows(layout: str, keep: tuple[str, ...]):
    columns = ["page_id", *keep, "position", "title", "price_text", "href"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                page = rec._asdict()
                for card in parse_cards(page["html"], layout):
                    rows.append({"page_id": int(page["page_id"]), **{k: page[k] for k in keep}, **card})
            yield pd.DataFrame(rows, columns=columns)

    return run


def extract_cards(pages: DataFrame, layout: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(page_id, kept page columns, position, title, price_text, href) for every card."""
    if layout not in ("listing", "search"):
        raise ValueError(f"unknown card layout {layout!r}")
    src = pages.select(F.col("page_id").cast("long").alias("page_id"), *keep, "html")
    kept = [src.schema[k] for k in keep]
    schema = T.StructType([CARD_SCHEMA["page_id"], *kept, *CARD_SCHEMA.fields[1:]])
    return src.mapInPandas(_card_rows(layout, tuple(keep)), schema)


def extract_listing_cards(
    pages: DataFrame,
    base: str,
    categories: list[str] | None = None,
    max_page: int = 17,
) -> DataFrame:
    """Offers from category pages: one row per listing card, price read, link made absolute
    when it starts with '/'. ``categories`` None means all; pages 1..max_page."""
    chosen = pages.where(F.col("page_no").between(1, max_page))
    if categories is not None:
        chosen = chosen.where(F.col("category").isin(list(categories)))
    cards = extract_cards(chosen, "listing", keep=("category", "page_no"))
    return cards.select(
        "page_id",
        "position",
        "category",
        "page_no",
        "title",
        parse_brl("price_text").alias("price"),
        absolute_url("href", base, "if_slash").alias("url"),
    )


def extract_search_cards(pages: DataFrame, base: str) -> DataFrame:
    """Offers from search pages: complete cards only, price read, base always prefixed."""
    cards = extract_cards(pages, "search")
    return cards.select(
        "page_id", "position", "title", parse_brl("price_text").alias("price"), absolute_url("href", base, "always").alias("url")
    )
