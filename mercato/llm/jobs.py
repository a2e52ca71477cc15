"""Corpus jobs: each reads its tables from a folder and applies one operator to all rows.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table per
name. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.chat import collapse_conversations
from mercato.llm.fingerprints import edit_fingerprints
from mercato.llm.near_duplicates import near_duplicates
from mercato.llm.packing import default_tokenizer, pack_documents
from mercato.llm.quality import BASE, STANDARD, quality_ledger, rejected
from mercato.llm.segmentation import sample_segmentations
from mercato.llm.sharding import shard_documents
from mercato.llm.storage import shared_folder
from mercato.llm.token_files import read_token_files, write_token_files
from mercato.llm.token_counts import prefix_token_counts, token_count
from mercato.llm.toxicity import train_toxicity_model
from mercato.llm.url_rules import judge_urls
from mercato.llm.whitening import whiten

TOKEN_LIMIT = 4096
"""Tokens that a document may have before it counts as too long."""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one that stays of each."""
    return near_duplicates(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and rule failures of all documents, with the verdict of the standard policy."""
    ledger = quality_ledger(table(spark, data_dir, "documents"))
    return ledger.withColumns({"base_failed": rejected(BASE), "kept": ~rejected(STANDARD)})


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents by a model that never sees a fifth of the labels."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity_model(documents, labels.where(~held_out).select("doc_id", "toxic"))
    return model.score(documents).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum for the ids of each piece."""
    pieces = pack_documents(table(spark, data_dir, "documents"), default_tokenizer("byte_bpe_50k.json"))
    return pieces.withColumn("token_ids", F.crc32("token_ids")).withColumnRenamed("token_ids", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as binary token files in a shared folder and read back from them."""
    tokenizer = default_tokenizer("word_bpe_49k.json")
    files = write_token_files(table(spark, data_dir, "documents"), f"{shared_folder(spark)}/tokens", tokenizer, end_id=2)
    return read_token_files(spark, files)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit fingerprints of all documents and of their texts with the second half replaced."""
    return edit_fingerprints(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents placed in eight shards, with the shard of each after one more is added."""
    placed = shard_documents(table(spark, data_dir, "documents"))
    return placed.withColumn("law", F.lit("key"))


def longest_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations as chat texts, without those that are the start of a longer one."""
    return collapse_conversations(table(spark, data_dir, "conversations"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the rule list or by what is learnt from it."""
    return judge_urls(table(spark, data_dir, "pages"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it spells the whole text again."""
    model = default_tokenizer("piece_bpe_32k.model")
    rows = sample_segmentations(table(spark, data_dir, "documents"), model, restore=True)
    lossless = F.coalesce("text", F.lit("")) == F.col("restored")
    return rows.select("doc_id", F.size("piece_ids").alias("n_pieces"), lossless.alias("lossless"), "piece_ids")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(table(spark, data_dir, "embeddings"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of all documents, taken from the counts of all their prefixes."""
    rows = prefix_token_counts(table(spark, data_dir, "documents"), default_tokenizer("piece_bpe_32k.model"))
    n_tokens = token_count(F.col("prefix_tokens")).cast("long")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return rows.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))
