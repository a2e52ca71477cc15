"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept: toxic documents go, then documents of poor quality, then all but
one of each group of near duplicates; what remains is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm.jobs import table
from mercato.llm.near_duplicates import without_near_duplicates
from mercato.llm.packing import default_tokenizer, pack_documents
from mercato.llm.quality import accepted_documents
from mercato.llm.storage import keep
from mercato.llm.toxicity import train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model learnt from the labelled ones does not call toxic."""
    model = train_toxicity_model(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return model.without_toxic(docs)


def remove_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail no quality rule of the standard policy."""
    return accepted_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is stored in the shared folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name)
    return docs
