"""Vector columns: cosine similarity of embedding arrays and score bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two numeric arrays, in double."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def norm(a: Column | str) -> Column:
    """Euclidean length of a numeric array, in double."""
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine_similarity(a: Column | str, b: Column | str) -> Column:
    """Cosine of two vectors; a null vector, a zero vector or NaN gives 0.0."""
    value = F.try_divide(dot(a, b), norm(a) * norm(b))
    return F.coalesce(F.nanvl(value, F.lit(None).cast("double")), F.lit(0.0))


def unit_vector(a: Column | str) -> Column:
    """The vector divided by its length, in double; a zero vector stays all zero.

    The length is repeated into an array beside the vector so that it is
    computed once per row rather than once per element.
    """
    n = norm(a)
    lengths = F.array_repeat(n, F.size(_col(a)))
    return F.zip_with(
        _col(a), lengths, lambda x, m: F.when(m > 0, x.cast("double") / m).otherwise(F.lit(0.0))
    )


# Labelling schemes for similarity scores. Each is a list of (lowest score,
# label) tried in order, then the label for everything else; a score of
# exactly -1 marks an offer without counterpart.
BAND_SCHEMES = {
    "broad": ([(0.85, "muito similar"), (0.5, "moderadamente similar")], "pouco similar", "exclusivo"),
    "strict": ([(0.95, "alta"), (0.85, "moderada")], "baixa", "exclusivo"),
    "graded": ([(0.9, "Muito Similar"), (0.8, "Similar"), (0.7, "Moderadamente Similar")], "Pouco Similar", None),
}


def similarity_band(score: Column | str, scheme: str = "broad") -> Column:
    """Label of a similarity score under one of the report schemes.

    broad: -1 'exclusivo'; >= 0.85 'muito similar'; >= 0.5 'moderadamente similar';
    else 'pouco similar'. strict: -1 'exclusivo'; >= 0.95 'alta'; >= 0.85
    'moderada'; else 'baixa'. graded: >= 0.9 'Muito Similar'; >= 0.8 'Similar';
    >= 0.7 'Moderadamente Similar'; else 'Pouco Similar'.
    """
    if scheme not in BAND_SCHEMES:
        raise ValueError(f"unknown band scheme {scheme!r}; expected one of {sorted(BAND_SCHEMES)}")
    cuts, other, exclusive = BAND_SCHEMES[scheme]
    s = _col(score)
    expr = None
    if exclusive is not None:
        expr = F.when(s == -1, F.lit(exclusive))
    for low, label in cuts:
        expr = F.when(s >= low, F.lit(label)) if expr is None else expr.when(s >= low, F.lit(label))
    return expr.when(s.isNotNull(), F.lit(other))
