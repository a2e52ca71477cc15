"""Text columns: comparable product names and titles, offer keys and links.

All functions are native Spark expressions. The accent-folding table is built
from the Unicode decomposition of the Latin letters, and the stop words come
from Spark's own Portuguese list, so nothing here runs Python per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mercato.functions.prices import try_cast

# A run of characters that are neither Unicode letters, Unicode digits nor '_'.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: Column | str) -> Column:
    """Lower case, punctuation runs to one space, outer spaces removed; accents stay.

    'Fogão  4-Bocas, de Aço!' becomes 'fogão 4 bocas de aço'.
    """
    return F.trim(F.regexp_replace(F.lower(_col(c)), NON_WORD_RUN, " "))


@lru_cache(maxsize=1)
def latin_fold_table() -> tuple[str, str]:
    """Accented Latin letters and their unaccented base letters, as two strings.

    Built from the canonical decomposition of U+00C0..U+024F and the Latin
    Extended Additional block: a letter that decomposes into one ASCII letter
    followed by combining marks maps to that letter.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and base[0].isascii() and base[0].isalpha():
            if all(unicodedata.combining(m) for m in base[1:]):
                src.append(ch)
                dst.append(base[0])
    return "".join(src), "".join(dst)


def fold_accents(c: Column | str) -> Column:
    """Replaces accented Latin letters with their base letters ('ação' -> 'acao')."""
    src, dst = latin_fold_table()
    return F.translate(_col(c), src, dst)


@lru_cache(maxsize=4)
def _stop_words(language: str) -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover

    SparkSession.getActiveSession()
    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def portuguese_stop_words() -> list[str]:
    """Spark's default Portuguese stop-word list."""
    return list(_stop_words("portuguese"))


def normalize_title(c: Column | str, stop_words: list[str] | None = None) -> Column:
    """Comparable title: lower case, accents folded, punctuation to spaces,
    stop words dropped, single spaces. A null title gives ''.

    Folding comes before the stop-word test, so an accented stop word such as
    'não' survives as 'nao'. 'Fogão  4-Bocas, de Aço!' becomes 'fogao 4 bocas aco'.
    """
    words = portuguese_stop_words() if stop_words is None else list(stop_words)
    cleaned = normalize_name(fold_accents(F.lower(_col(c))))
    tokens = F.split(cleaned, " ")
    stops = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    kept = F.filter(tokens, lambda t: (t != "") & ~F.array_contains(stops, t))
    return F.coalesce(F.array_join(kept, " "), F.lit(""))


def _shortest_decimal_digits(price: Column) -> Column:
    """Digits of a double written as the shortest plain decimal with one decimal digit.

    99.9 gives '999', 1299.0 gives '12990', -5.0 gives '50'. The value goes
    through a decimal so that large values are never written with an exponent.
    """
    shortest = price.cast("double").cast("string")
    text = F.when(
        F.instr(shortest, "E") > 0,
        try_cast(try_cast(shortest, "decimal(38,10)"), "string"),
    ).otherwise(shortest)
    trimmed = F.regexp_replace(text, r"0+$", "")
    padded = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    plain = F.when(F.instr(text, ".") > 0, padded).otherwise(F.concat(text, F.lit(".0")))
    return F.regexp_replace(plain, r"[^0-9]", "")


def offer_key(prefix: str, name_clean: Column | str, price: Column | str) -> Column:
    """Readable key: prefix, the ASCII letters and digits of the clean name, the price digits.

    Not unique (12.5 and 1.25 collide) and never a join key. A null price gives null.
    """
    name_part = F.regexp_replace(_col(name_clean), r"[^A-Za-z0-9]", "")
    digits = _shortest_decimal_digits(_col(price))
    return F.when(
        _col(price).isNotNull() & digits.isNotNull(),
        F.concat(F.lit(prefix), F.lit("_"), name_part, F.lit("_"), digits),
    )


URL_RULES = ("unless_http", "if_slash", "always")


def absolute_url(c: Column | str, base: str, rule: str = "unless_http") -> Column:
    """Joins a site base to a link by plain text concatenation.

    unless_http: unchanged when it starts with 'http', else base + link.
    if_slash: base + link only when the link starts with '/'.
    always: base + link.
    """
    u = _col(c)
    joined = F.concat(F.lit(base), u)
    if rule == "unless_http":
        return F.when(u.startswith("http"), u).otherwise(joined)
    if rule == "if_slash":
        return F.when(u.startswith("/"), joined).otherwise(u)
    if rule == "always":
        return joined
    raise ValueError(f"unknown url rule {rule!r}; expected one of {URL_RULES}")
