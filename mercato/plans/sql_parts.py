"""Reusable pieces of the DuckDB SQL that states the jobs' results.

Functions return SQL expressions over the given column expression. The
regular expressions are those of ``mercato.functions.prices``; white space
includes Unicode space separators such as the no-break space.
"""

_AMOUNT = r"-?(?:\d{1,3}(?:\.\d{3})+|\d+),\d{1,2}"
_NOISE = r"ou|R\$|[\s\p{Z}]"
_OUTER = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def brl(t: str) -> str:
    """Corrected Brazilian price reading of text expression ``t``."""
    amount = f"regexp_extract({t}, '{_AMOUNT}', 0)"
    rest = f"regexp_replace({t}, '{_NOISE}', '', 'g')"
    return (
        f"(CASE WHEN {amount} <> '' THEN TRY_CAST(replace(replace({amount}, '.', ''), ',', '.') AS DOUBLE) "
        f"WHEN regexp_matches({rest}, '^-?\\d{{1,3}}(\\.\\d{{3}})+$') THEN TRY_CAST(replace({rest}, '.', '') AS DOUBLE) "
        f"WHEN regexp_matches({rest}, '^-?\\d+(\\.\\d+)?$') THEN TRY_CAST({rest} AS DOUBLE) END)"
    )


def trim_any(t: str) -> str:
    """Text without leading and trailing white space of any kind."""
    return f"regexp_replace({t}, '{_OUTER}', '', 'g')"


def plain(t: str) -> str:
    """Plain number reading: sign, digits and at most one '.', else null."""
    s = trim_any(t)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') THEN TRY_CAST({s} AS DOUBLE) END)"


def cosine(a: str, b: str) -> str:
    """Cosine of two float lists in double; 0.0 when either is all zero."""
    a, b = f"{a}::DOUBLE[]", f"{b}::DOUBLE[]"
    return (
        f"(CASE WHEN list_dot_product({a}, {a}) = 0 OR list_dot_product({b}, {b}) = 0 THEN 0.0 "
        f"ELSE list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b}))) END)"
    )


ANALYSED_SALES = "(SELECT * FROM invoice_lines WHERE store_id = 102 AND category = 'VAREJO' AND quantity > 3)"
NAMING_PRODUCTS = "(SELECT * FROM catalog_items WHERE store_id = 102 AND category = 'VAREJO')"
LATEST_RULES = "(SELECT * FROM rule_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM rule_snapshots))"
CONTACTABLE = "(SELECT * FROM customer_profiles WHERE (phone_1 IS NOT NULL OR phone_2 IS NOT NULL) AND opt_out IS NULL)"


def one_item_rules(sales: str, names: str | None, min_support: str = "0.001", min_confidence: str = "0.05") -> str:
    """CTEs ending in ``rules`` (x, y, cx, cy, p, n, and names when given) of one-item rules over ``sales``."""
    named = ""
    join = ""
    if names is not None:
        named = ", na.name AS item_name, nb.name AS companion_name"
        join = "JOIN nm na ON na.item_id = pr.x JOIN nm nb ON nb.item_id = pr.y"
    nm = f", nm AS (SELECT item_id, arg_min(name, seq) AS name FROM {names} GROUP BY item_id)" if names else ""
    return f"""
s AS (SELECT * FROM {sales}),
ob AS (SELECT DISTINCT order_id, item_id FROM s WHERE item_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM ob),
io AS (SELECT item_id, COUNT(*) AS c FROM ob GROUP BY item_id),
pr AS (SELECT a.item_id AS x, b.item_id AS y, COUNT(*) AS p FROM ob a JOIN ob b
       ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY 1, 2){nm},
rules AS (
  SELECT pr.x, pr.y, ia.c AS cx, ib.c AS cy, pr.p, n.n{named}
  FROM pr JOIN io ia ON ia.item_id = pr.x JOIN io ib ON ib.item_id = pr.y CROSS JOIN n {join}
  WHERE pr.p >= CEIL({min_support} * n.n) AND pr.p::DOUBLE / ia.c >= {min_confidence}
)"""


def clean_products() -> str:
    """The cleaned catalog: lowest-seq row per item, text trimmed, plain price."""
    return f"""(SELECT item_id, seq, {trim_any('name')} AS name, {trim_any('category')} AS category, merch_group,
    {plain('price')} AS price, promo_price, on_promo, stock, store_id, updated_at
  FROM catalog_items QUALIFY ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY seq) = 1)"""
