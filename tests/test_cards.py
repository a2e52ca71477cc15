"""Product cards from stored pages: both layouts, odd markup, cut-off pages."""

from __future__ import annotations

from mercato.sources import pages

BASE = "https://shop.example"

# Made-up pages for the test: nested tags, entities, a no-break space in the
# price, a card without link, without title and without price.
LISTING_PAGE = """<html><body>
<a href="/p/1" data-testid="product-card-container"><div data-testid="product-card-content">
  <h2 data-testid="product-title"> Fogão <b>4 Bocas</b> &amp; Forno </h2>
  <p data-testid="price-value">R$&nbsp;1.299,90</p><img src="x.png"></div></a>
<div data-testid="product-card-content"><h2>Sem link</h2><p data-testid="price-value">ou R$ 99,90</p></div>
<a href="p/3"><div data-testid="product-card-content"><p data-testid="price-value">10,00</p></div></a>
<a href="/p/4" data-testid="product-card-container"><div data-testid="product-card-content"><h2>Sem preço</h2></div></a>
</body></html>"""

CUT_PAGE = """<a href="/p/1" data-testid="product-card-container"><div data-testid="product-card-content">
<h2 data-testid="product-title">Inteiro</h2><p data-testid="price-value">5,00</p></div></a>
<a href="/p/2" data-testid="product-card-container"><div data-testid="product-card-content"><h2 data-testid="product-ti"""


def _pages(spark, html_by_id):
    rows = [(pid, "cat", 1, html) for pid, html in html_by_id.items()]
    return spark.createDataFrame(rows, "page_id long, category string, page_no int, html string")


def test_listing_cards(spark):
    df = _pages(spark, {1: LISTING_PAGE, 2: "<html>no cards</html>", 3: None})
    rows = pages.extract_listing_cards(df, BASE).orderBy("page_id", "position").collect()
    assert [(r.page_id, r.position) for r in rows] == [(1, 1), (1, 2), (1, 3), (1, 4)]
    assert rows[0].title == "Fogão 4 Bocas & Forno" and rows[0].price == 1299.9 and rows[0].url == BASE + "/p/1"
    assert rows[1].title == "Sem link" and rows[1].price == 99.9 and rows[1].url == ""
    assert rows[2].title == pages.MISSING_TITLE and rows[2].price == 10.0 and rows[2].url == "p/3"
    assert rows[3].title == "Sem preço" and rows[3].price is None


def test_search_cards_skip_incomplete_cards(spark):
    df = _pages(spark, {1: LISTING_PAGE})
    rows = pages.extract_search_cards(df, BASE).orderBy("position").collect()
    assert [(r.position, r.title, r.price, r.url) for r in rows] == [(1, "Fogão 4 Bocas & Forno", 1299.9, BASE + "/p/1")]


def test_cut_off_page_keeps_closed_cards(spark):
    rows = pages.extract_search_cards(_pages(spark, {7: CUT_PAGE}), BASE).collect()
    assert [(r.position, r.title, r.price) for r in rows] == [(1, "Inteiro", 5.0)]


def test_category_and_page_filters(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, LISTING_PAGE), (2, "b", 1, LISTING_PAGE), (3, "a", 18, LISTING_PAGE)],
        "page_id long, category string, page_no int, html string",
    )
    got = {r.page_id for r in pages.extract_listing_cards(df, BASE, categories=["a"]).collect()}
    assert got == {1}
