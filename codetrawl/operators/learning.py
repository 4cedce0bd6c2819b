"""Models that predict review outcomes from source text alone.

Both learn from past analyses: the label is what a model review reported
for the notebook's latest successful call, and the features are hashed
presence of the source's word tokens.  The classifier is an L2-regularised
logistic regression; its scores are calibrated probabilities, so a cut at
0.5 is meaningful.  Each fit is a bounded number of distributed gradient
passes over the training rows.  The pipelines are Spark ML stages, so
tokenizing, hashing and fitting run on the executors; nothing is sampled and
every notebook with a label takes part.  Sources are read once: their features
are stored, and fits and predictions read those.

* :func:`triage_severity_model` scores each notebook's chance of a
  high-severity review (score 7 or more), to decide what to send first.
* :func:`category_classifier` predicts the set of issue categories, one
  binary model per category, as a cheap offline stand-in for a review.

Each notebook is assigned to the training or the held-out split by a hash of
its path, so the split is stable across runs and partitionings.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetrawl.schemas import CATEGORIES
from codetrawl.session import keep

# Hashed token slots; each fit ships a coefficient vector of this width.
NUM_FEATURES = 1 << 16
HOLDOUT_SHARE = 0.25
# Category models fitted at the same time.
MAX_PARALLEL_FITS = 4


def split_of(path: Column, share: float = HOLDOUT_SHARE) -> Column:
    """'test' for a stable ``share`` of paths, else 'train'."""
    bucket = F.pmod(F.xxhash64(path), F.lit(10_000))
    return F.when(bucket < int(share * 10_000), F.lit("test")).otherwise(F.lit("train"))


def _features() -> list:
    return [
        RegexTokenizer(inputCol="code_content", outputCol="tokens", pattern=r"[^A-Za-z0-9_]+",
                       minTokenLength=2, toLowercase=False),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True),
    ]


# Gradient passes per fit; each pass is one distributed aggregation.
MAX_ITER = 25


def _classifier(suffix: str = "") -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITER,
                              regParam=0.01, predictionCol=f"prediction{suffix}",
                              probabilityCol=f"probability{suffix}",
                              rawPredictionCol=f"rawPrediction{suffix}")


def stored_features(inventory: DataFrame, analyses: DataFrame) -> DataFrame:
    """Every inventory notebook's features, and what its review reported.

    Columns: notebook_path, split ('unlabelled' without a successful
    analysis), severity_score, issue_categories and features.
    """
    ok = analyses.filter(F.col("success")).select(
        "notebook_path", "severity_score", "issue_categories", split_of(F.col("notebook_path")).alias("split"))
    sources = inventory.select("notebook_path", "code_content").join(ok, "notebook_path", "left")
    return keep(PipelineModel(_features()).transform(sources).select(
        "notebook_path", F.coalesce("split", F.lit("unlabelled")).alias("split"),
        "severity_score", "issue_categories", "features"))


def _training_rows(notebooks: DataFrame) -> DataFrame:
    """The training split, in one part per core at most.

    In each pass every part sends a gradient as wide as the model, so more
    parts would only send more.
    """
    cores = notebooks.sparkSession.sparkContext.defaultParallelism
    return notebooks.filter(F.col("split") == "train").coalesce(cores)


@dataclass
class Evaluation:
    """Held-out quality of a binary model."""

    accuracy: float
    baseline: float
    test_rows: int


def triage_severity_model(inventory: DataFrame, analyses: DataFrame,
                          threshold: int = 7) -> tuple[DataFrame, PipelineModel | None]:
    """Scores for every inventory notebook and the fitted model.

    Columns: notebook_path, split ('train', 'test' or 'unlabelled'),
    high_severity (the known label or null), p_high, predicted_high.  Without
    reviewed notebooks to learn from there is no model, and scores are null.
    """
    notebooks = stored_features(inventory, analyses)
    high = F.col("severity_score") >= threshold
    train = _training_rows(notebooks)
    fitted = None if train.isEmpty() else _classifier().fit(train.withColumn("label", high.cast("double")))
    scored, p_high = (fitted.transform(notebooks), vector_to_array("probability")[1]) if fitted else \
        (notebooks, F.lit(None).cast("double"))
    scores = scored.select("notebook_path", "split", high.alias("high_severity"), p_high.alias("p_high"))
    return (scores.withColumn("predicted_high", F.col("p_high") >= 0.5),
            PipelineModel([*_features(), fitted]) if fitted else None)


def evaluate(scores: DataFrame, label: str, prediction: str) -> Evaluation:
    """Accuracy on the held-out split against always predicting the majority."""
    row = (scores.filter(F.col("split") == "test")
           .agg(F.count(F.lit(1)).alias("n"),
                F.count_if(F.col(label) == F.col(prediction)).alias("right"),
                F.count_if(F.col(label)).alias("pos"))).first()
    n = row["n"] or 0
    if n == 0:
        return Evaluation(float("nan"), float("nan"), 0)
    majority = max(row["pos"], n - row["pos"])
    return Evaluation(row["right"] / n, majority / n, n)


def category_classifier(inventory: DataFrame, analyses: DataFrame,
                        categories: list[str] | None = None) -> DataFrame:
    """Predicted categories per inventory notebook, one model per category.

    Columns: notebook_path, split, reported (the sorted categories of the
    review, null when unlabelled) and predicted (sorted predicted categories).
    Features are computed once and reused by every per-category fit.
    """
    categories = categories or CATEGORIES
    everything = stored_features(inventory, analyses).withColumn(
        "reported", F.array_sort(F.array_distinct(
            F.filter("issue_categories", lambda c: c.isNotNull()))))
    train = _training_rows(everything).select("features", "reported")
    present = {r["c"] for r in train.select(F.explode("reported").alias("c"))
               .where(F.col("c").isin(categories)).distinct().collect()}
    wanted = [(i, c) for i, c in enumerate(categories) if c in present]

    def fit(item):
        i, category = item
        label = F.array_contains("reported", category).cast("double")
        return i, category, _classifier(f"_{i}").fit(train.withColumn("label", label))

    # The per-category fits are independent; submitting them from several
    # threads lets the scheduler run their jobs side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(len(wanted), MAX_PARALLEL_FITS))) as pool:
        fitted = list(pool.map(fit, wanted))
    predicted = []
    for i, category, model in fitted:
        everything = model.transform(everything).drop(f"probability_{i}", f"rawPrediction_{i}")
        predicted.append(F.when(F.col(f"prediction_{i}") == 1.0, F.lit(category)))
    chosen = F.array_sort(F.filter(F.array(*predicted), lambda c: c.isNotNull())) if predicted \
        else F.array().cast("array<string>")
    return everything.select("notebook_path", "split", "reported", chosen.alias("predicted"))
