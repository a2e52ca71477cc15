"""Blocking of web addresses: a rule list, and association rules learnt from it.

Addresses that the list decides are labelled examples. FP-growth mines which
combinations of address tokens imply that an address is blocked, and those
rules judge the addresses on which the list is silent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import keep

BLOCKED = "=block"
LEAST_ADDRESSES = 20


@dataclass(frozen=True)
class ListRule:
    """Decides addresses of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    ListRule("org", "/", "allow"),
    ListRule("example.org", "/es/", "block"),
    ListRule("example.org", "/en/1", "block"),
    ListRule("com", "/fr/", "allow"),
    ListRule("com", "/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^?#]*", 0)
    host = F.translate(F.substring_index(rest, "/", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.substring(rest, F.length(host) + 1, F.length(rest))


def _listed(rules: Sequence[ListRule]) -> Column:
    """The longest fitting rule as a struct of name and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # a longer one overrides
        fits = ((F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit("." + rule.host))) & F.startswith(F.col("path"), F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _tokens() -> Column:
    """Distinct labels of the host and words of the path, marked by where they stand. Numbers in paths are left out."""
    host = F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("host:"), t))
    path = F.transform(F.regexp_extract_all("path", F.lit(r"[^/.\-_0-9]+"), F.lit(0)), lambda t: F.concat(F.lit("path:"), F.lower(t)))
    return F.array_distinct(F.concat(host, path))


def mine_block_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """``(tokens, confidence)``: token combinations that imply a block, from ``labelled(tokens, blocked)``.

    A combination that contains a shorter one with at least its confidence is
    left out.
    """
    # A combination seen in a handful of addresses proves nothing, however small the list.
    min_support = min(1.0, max(min_support, LEAST_ADDRESSES / max(labelled.count(), 1)))
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = keep(model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(F.array_sort("antecedent").alias("tokens"), "confidence"), "block-rules")
    parts = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("part"), F.col("confidence").alias("sure")).where(F.col("part")[0] == F.col("token"))
    wider = rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(parts, "token")
    wider = wider.where((F.size("part") < F.size("tokens")) & (F.col("sure") >= F.col("confidence")) & (F.size(F.array_except("part", "tokens")) == 0))
    return rules.join(wider.select("tokens").distinct(), "tokens", "left_anti")


def judge_urls(
    pages: DataFrame, rules: Sequence[ListRule] = RULES, id_col: str = "page_id", url_col: str = "url", min_support: float = 0.01, min_confidence: float = 0.9
) -> DataFrame:
    """One row per page: ``host``, ``path``, the list ``rule`` that decides (or null) and the ``verdict``.

    Without a list rule, an address is blocked if it holds all tokens of a mined
    combination, which ``mined`` then shows; otherwise it is allowed. Null
    addresses have no tokens and are allowed. Each distinct host and path is
    judged once; repeated rows and rows without an id get the same verdict.
    """
    host, path = host_and_path(F.col(url_col).cast("string"))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("listed", _listed(rules))
    rows = keep(rows.select("id", "host", "path", "listed.*"), "addresses")
    labelled = rows.where("rule is not null").select(_tokens().alias("tokens"), (F.col("verdict") == "block").alias("blocked"))
    mined = mine_block_rules(labelled, min_support, min_confidence)
    # The inverted index: a combination is looked up by its first token, then checked whole.
    index = mined.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("combination"), "confidence")
    open_rows = rows.where("rule is null").select("host", "path").distinct().withColumn("tokens", _tokens())
    hits = open_rows.select("host", "path", "tokens", F.explode("tokens").alias("token")).join(index, "token")
    hits = hits.where(F.size(F.array_except("combination", "tokens")) == 0)
    blocked = hits.groupBy("host", "path").agg(F.max_by("combination", F.struct("confidence", "combination")).alias("mined"))
    judged = rows.join(blocked, ["host", "path"], "left")
    learnt = F.when(F.col("mined").isNotNull(), "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", learnt).alias("verdict"), F.when(F.col("rule").isNull(), F.col("mined")).alias("mined")
    )
