"""Repeat-buyer model: examples, one-hot features, stratified split, forest, AUC.

An example is a customer with at least one invoice line and a profile. Its
label says whether the customer placed more than one order, and its features
are the city and state of the customer's newest profile.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.customers import current_customers, repeat_buyer_label

FEATURE_COLUMNS = ("city", "state")
SPLIT_BUCKET_BITS = 10


def examples(sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """(customer_id, label, city, state); a null city or state becomes ''."""
    labels = repeat_buyer_label(sales).select("customer_id", "label")
    latest = current_customers(profiles.select("customer_id", "city", "state", "updated_at"))
    return labels.join(latest, "customer_id").select(
        "customer_id", "label", F.coalesce("city", F.lit("")).alias("city"), F.coalesce("state", F.lit("")).alias("state")
    )


def encoding_stages(columns=FEATURE_COLUMNS, keep_invalid: bool = True):
    """Stages that one-hot encode text columns, dropping each one's alphabetically first level.

    Every value gets the same one-character prefix, which keeps text order
    and gives the empty text a non-empty level name. Indexing in descending
    text order puts the first level last, where the encoder's dropLast
    removes it. With ``keep_invalid`` a value unseen in training gets an index
    of its own, which is then the one removed; ``fit_forest`` cuts the first
    level afterwards.
    """
    keys = ", ".join(f"concat('=', {c}) AS {c}_key" for c in columns)
    prefix = SQLTransformer(statement=f"SELECT *, {keys} FROM __THIS__")
    # One indexer for all columns counts every column's levels in one pass.
    indexer = StringIndexer(
        inputCols=[f"{c}_key" for c in columns],
        outputCols=[f"{c}_idx" for c in columns],
        stringOrderType="alphabetDesc",
        handleInvalid="keep" if keep_invalid else "error",
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in columns], outputCols=[f"{c}_vec" for c in columns], dropLast=True)
    return [prefix, indexer], encoder


def one_hot_features(ex: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """(customer_id, label, features): 0/1 per remaining level of each column, in text order."""
    stages, encoder = encoding_stages(columns, keep_invalid=False)
    model = Pipeline(stages=[*stages, encoder]).fit(ex)
    encoded = model.transform(ex)
    parts = [F.reverse(vector_to_array(F.col(f"{c}_vec"))) for c in columns]
    features = F.transform(F.concat(*parts), lambda x: x.cast("int"))
    return encoded.select("customer_id", "label", features.alias("features"))


def stratified_split(ex: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "customer_id", label: str = "label") -> DataFrame:
    """Adds is_test: exactly round(n_label * test_size) examples of each label (half up).

    Examples are ordered by a seeded hash of the key. The global position of
    each example within its label is the count of earlier hash buckets plus
    its rank inside its bucket, so no task ever sorts a whole label.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    shift = 64 - SPLIT_BUCKET_BITS
    keyed = ex.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), shift))
    per_bucket = keyed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy(label)
    offsets = per_bucket.select(
        label,
        "_b",
        F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_off"),
        F.sum("_nb").over(totals).alias("_n"),
    )
    within = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = keyed.join(offsets, [label, "_b"]).withColumn("_pos", F.col("_off") + F.row_number().over(within))
    quota = F.round(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(test_size))), 0)
    return ranked.withColumn("is_test", F.col("_pos") <= quota).drop("_h", "_b", "_off", "_n", "_pos")


def fit_forest(train: DataFrame, num_trees: int = 100, seed: int = 42, columns=FEATURE_COLUMNS) -> PipelineModel:
    """Encoding stages and a random forest on the label, fitted as one model.

    The alphabetically first level of each column has no feature. A value
    unseen in training has none either, so it counts as that level.
    """
    stages, encoder = encoding_stages(columns)
    indexed = Pipeline(stages=stages).fit(train)
    levels = [len(labels) for labels in indexed.stages[-1].labelsArray]
    starts = [sum(levels[:k]) for k in range(len(levels))]
    # The first level stands last. Where every column has a single level, one constant feature stays.
    kept = [start + k for start, n in zip(starts, levels, strict=True) for k in range(n - 1)] or [0]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in columns], outputCol="levels")
    slicer = VectorSlicer(inputCol="levels", outputCol="features", indices=kept)
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees, seed=seed)
    return Pipeline(stages=[*indexed.stages, encoder, assembler, slicer, forest]).fit(train)


def train_repeat_buyer(
    ex: DataFrame, test_size: float = 0.2, seed: int = 42, num_trees: int = 100
) -> tuple[PipelineModel, DataFrame]:
    """Fits the forest on the training customers and scores the test customers.

    Returns the fitted pipeline and (customer_id, label, score) of test
    customers, score being the predicted probability of label 1.
    """
    split = stratified_split(ex, test_size, seed)
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    model = fit_forest(train.withColumn("label", F.col("label").cast("double")), num_trees, seed)
    scored = model.transform(test.withColumn("label", F.col("label").cast("double")))
    out = scored.select(
        "customer_id", F.col("label").cast("int").alias("label"), vector_to_array("probability")[1].alias("score")
    )
    return model, out


def score_customers(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """``customers`` with ``score``, the probability that each buys more than once.

    The model sees a place only, so each distinct city and state is scored once.
    A null or unknown one counts as in training.
    """
    filled = {f"_{c}": F.coalesce(c, F.lit("")) for c in FEATURE_COLUMNS}
    keyed = customers.withColumns(filled)
    places = keyed.select(*filled).distinct().toDF(*FEATURE_COLUMNS)
    scored = model.transform(places).select(*[F.col(c).alias(f"_{c}") for c in FEATURE_COLUMNS], vector_to_array("probability")[1].alias("score"))
    return keyed.join(scored, list(filled)).drop(*filled)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Area under the ROC curve; tied scores count half. None with a single class."""
    counts = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double"))))
