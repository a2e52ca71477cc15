"""Price columns: reading displayed prices, price gaps and discounts.

Every function maps Columns to a Column built from Spark's native string and
math expressions, so the work stays inside whole-stage code generation and
also runs on streaming DataFrames.

Displayed prices come in several shapes ('R$ 1.299,90', 'ou R$ 99,90',
'1299.90', '5886,00', 'Indisponível'). ``parse_price`` reads them with one
of several dialects. ``brl`` is the corrected Brazilian reading and the
default. ``plain`` accepts only a plain dot-decimal number. The other
dialects reproduce older reports' readings, defects included, so that old
numbers can be regenerated and compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Comma-decimal amount with optional dot thousands, such as 1.299,90 or 5886,00.
BRL_AMOUNT = r"-?(?:\d{1,3}(?:\.\d{3})+|\d+),\d{1,2}"
# An integer written with dot thousands, such as 1.299 or -12.500.000.
DOT_THOUSANDS = r"^-?\d{1,3}(\.\d{3})+$"
# A dot-decimal number, such as 1299.90 or -5.
DOT_DECIMAL = r"^-?\d+(\.\d+)?$"
# Text accepted by the plain reading: optional sign, digits, at most one dot.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)$"
# Noise removed before reading a dot number: the word 'ou', the currency sign
# and every white space character (no-break space included).
BRL_NOISE = r"(?U)ou|R\$|\s"
# Leading or trailing white space of any kind, no-break space included.
OUTER_SPACE = r"(?U)^\s+|\s+$"
# The old regex reader's amount shape, such as 1.234,56 (two decimals).
LEGACY_AMOUNT = r"\d{1,3}(?:\.\d{3})*,\d{2}"

DIALECTS = ("brl", "plain", "basic", "regex", "card", "loose", "strip_prefix")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: Column | str, to: str) -> Column:
    """Cast that yields null instead of failing on malformed input."""
    return _col(c).try_cast(to)


def strip_outer_space(c: Column | str) -> Column:
    """Removes leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), OUTER_SPACE, "")


def _comma_amount(text: Column) -> Column:
    """Reads '1.299,90' as 1299.9: dots are thousands, the comma is decimal."""
    return try_cast(F.translate(text, ",.", "."), "double")


def parse_brl(c: Column | str) -> Column:
    """Corrected Brazilian price reading.

    The first rule that applies wins: a comma-decimal amount anywhere in the
    text; else, after removing 'ou', 'R$' and white space, an integer with
    dot thousands; else a dot-decimal number; else null.
    """
    text = _col(c).cast("string")
    amount = F.regexp_extract(text, BRL_AMOUNT, 0)
    rest = F.regexp_replace(text, BRL_NOISE, "")
    return (
        F.when(amount != "", _comma_amount(amount))
        .when(rest.rlike(DOT_THOUSANDS), try_cast(F.regexp_replace(rest, r"\.", ""), "double"))
        .when(rest.rlike(DOT_DECIMAL), try_cast(rest, "double"))
    )


def parse_plain(c: Column | str) -> Column:
    """Reads a plain number: sign, digits and at most one dot, else null."""
    text = strip_outer_space(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER), try_cast(text, "double"))


def parse_basic(c: Column | str) -> Column:
    """Old cleaner: drops 'ou R$' and all dots, the comma becomes the point."""
    return parse_plain(F.translate(F.regexp_replace(_col(c).cast("string"), r"ou R\$", ""), ",.", "."))


def parse_regex(c: Column | str) -> Column:
    """Old report reader: first '1.234,56' amount, else strip 'R$', 'ou' and dots.

    Failure and null give 0.0. Its amount pattern lacks a sign and starts
    at most three digits before the comma, so '5886,00' reads as 886.0.
    """
    text = _col(c).cast("string")
    amount = F.regexp_extract(text, LEGACY_AMOUNT, 0)
    rest = F.trim(F.regexp_replace(text, r"R\$|ou|\.", ""))
    value = F.when(amount != "", _comma_amount(amount)).otherwise(parse_plain(F.translate(rest, ",", ".")))
    return F.coalesce(value, F.lit(0.0))


def parse_card(c: Column | str) -> Column:
    """Old listing-card reader: first '1.234,56' amount, else digits and commas only."""
    text = _col(c).cast("string")
    amount = F.regexp_extract(text, LEGACY_AMOUNT, 0)
    rest = F.regexp_replace(text, r"[^\d,]", "")
    return F.when(amount != "", _comma_amount(amount)).otherwise(parse_plain(F.translate(rest, ",", ".")))


def parse_loose(c: Column | str) -> Column:
    """Old search-page reader: keep digits, commas and dots, commas become dots.

    Failure and null give 0.0, so '1.299,90' reads as 0.0.
    """
    text = F.translate(F.regexp_replace(_col(c).cast("string"), r"[^\d,.]", ""), ",", ".")
    return F.coalesce(try_cast(text, "double"), F.lit(0.0))


def parse_strip_prefix(c: Column | str) -> Column:
    """Removes 'ou' and 'R$' and reads a dot-decimal number."""
    return parse_plain(F.regexp_replace(_col(c).cast("string"), r"R\$|ou", ""))


_READERS = {
    "brl": parse_brl,
    "plain": parse_plain,
    "basic": parse_basic,
    "regex": parse_regex,
    "card": parse_card,
    "loose": parse_loose,
    "strip_prefix": parse_strip_prefix,
}


def parse_price(c: Column | str, dialect: str = "brl", source_type=None) -> Column:
    """Reads a displayed price as a double with the named dialect.

    When ``source_type`` says the column is already numeric it passes
    through as a double, whatever the dialect.
    """
    if dialect not in _READERS:
        raise ValueError(f"unknown price dialect {dialect!r}; expected one of {DIALECTS}")
    if isinstance(source_type, NumericType):
        return _col(c).cast("double")
    return _READERS[dialect](c)


def positive_or_null(c: Column | str) -> Column:
    """Keeps prices above zero; zero, negatives and null become null."""
    p = _col(c)
    return F.when(p > 0, p)


def diff_signed(p1: Column | str, p2: Column | str) -> Column:
    """(p2 - p1) / p1 * 100, null unless both prices are above 0."""
    a, b = _col(p1), _col(p2)
    return F.when((a > 0) & (b > 0), (b - a) / a * 100.0)


def diff_mean(p1: Column | str, p2: Column | str) -> Column:
    """|p1 - p2| / mean(p1, p2) * 100; null when a price is null or the mean is 0.

    Symmetric in its two arguments.
    """
    a, b = _col(p1).cast("double"), _col(p2).cast("double")
    return F.try_divide(F.abs(a - b), (a + b) / 2.0) * 100.0


def diff_min(p1: Column | str, p2: Column | str) -> Column:
    """|(p1 - p2) / min(p1, p2)| * 100; 0.0 when either price is 0 or null."""
    a, b = _col(p1).cast("double"), _col(p2).cast("double")
    value = F.abs(F.try_divide(a - b, F.least(a, b))) * 100.0
    return F.when(a.isNull() | b.isNull() | (a == 0) | (b == 0), F.lit(0.0)).otherwise(
        F.coalesce(value, F.lit(0.0))
    )


def format_percent(c: Column | str) -> Column:
    """Rounds half away from zero to two decimals and appends '%'; null stays null."""
    v = _col(c)
    return F.when(v.isNotNull(), F.format_string("%.2f%%", F.round(v, 2)))


def discount_pct(list_price: Column | str, promo_price: Column | str) -> Column:
    """(list - promo) / list * 100 clamped to [0, 100]; null without both or at list 0."""
    lp, pp = _col(list_price), _col(promo_price)
    raw = F.try_divide(lp - pp, lp) * 100.0
    return F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))
