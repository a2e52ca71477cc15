"""Text embeddings as an array<float> column.

``embed_text`` applies a caller-supplied encoder (any callable mapping a list
of texts to a list of vectors, such as a sentence-embedding model) through an
iterator pandas UDF: the encoder is built once per task and fed Arrow batches
of ``batch_size`` texts. Null text gives a null vector, and encoder errors
propagate instead of yielding empty results.

Without an encoder, ``hashed_token_embedding`` gives a deterministic lexical
embedding computed natively in Spark: each token of the normalized text adds
+1 or -1 (by a hash bit) to the slot chosen by another hash. It compares
wording, not meaning. The tokens are split by their sign bit into two lists,
MLlib's ``HashingTF`` counts each list into ``dim`` slots in the JVM, and the
two count vectors are subtracted, so a row costs one pass over its tokens
and one over its slots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.text import normalize_name

DEFAULT_DIM = 64


def hashed_token_embedding(df: DataFrame, text_col: str, out_col: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Adds ``out_col``: the signed feature-hashing vector of the text's tokens; null text gives null."""
    from pyspark.ml.feature import HashingTF
    from pyspark.ml.functions import vector_to_array

    text = F.col(text_col)
    tokens = F.filter(F.split(normalize_name(text), " "), lambda t: t != "")
    split = df.withColumn("_tok_all", F.coalesce(tokens, F.array().cast("array<string>"))).withColumns(
        {
            "_plus": F.filter("_tok_all", lambda t: F.xxhash64(F.lit("sign"), t) >= 0),
            "_minus": F.filter("_tok_all", lambda t: F.xxhash64(F.lit("sign"), t) < 0),
        }
    )
    counted = HashingTF(inputCol="_plus", outputCol="_vp", numFeatures=dim).transform(split)
    counted = HashingTF(inputCol="_minus", outputCol="_vm", numFeatures=dim).transform(counted)
    diff = F.zip_with(vector_to_array("_vp"), vector_to_array("_vm"), lambda p, m: (p - m).cast("float"))
    return counted.withColumn(out_col, F.when(text.isNotNull(), diff)).drop("_tok_all", "_plus", "_minus", "_vp", "_vm")


def _encoder_udf(make_encoder: Callable[[], Callable[[list[str]], list]], batch_size: int):
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = make_encoder()
        for texts in batches:
            out = [None] * len(texts)
            present = [i for i, t in enumerate(texts) if t is not None and not (isinstance(t, float) and pd.isna(t))]
            for start in range(0, len(present), batch_size):
                chunk = present[start : start + batch_size]
                vectors = encoder([texts.iloc[i] for i in chunk])
                for i, v in zip(chunk, vectors):
                    out[i] = [float(x) for x in v]
            yield pd.Series(out, dtype=object)

    return encode


def embed_text(
    df: DataFrame,
    text_col: str,
    out_col: str = "embedding",
    make_encoder: Callable[[], Callable[[list[str]], list]] | None = None,
    batch_size: int = 1000,
    dim: int = DEFAULT_DIM,
) -> DataFrame:
    """Adds or replaces ``out_col`` with an embedding of ``text_col``.

    ``make_encoder`` is called once per task and must return a function from
    a list of texts to a list of vectors. Without it the native hashed-token
    embedding of ``dim`` slots is used.
    """
    if make_encoder is None:
        return hashed_token_embedding(df, text_col, out_col, dim)
    return df.withColumn(out_col, _encoder_udf(make_encoder, batch_size)(F.col(text_col)))
