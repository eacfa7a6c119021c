"""Rating imputation: learn the 1-5 rate from review wording and label.

A multinomial logistic regression over hashed word counts (TF-IDF) plus the
lower-cased sentiment label, trained with Spark ML on the current reviews
that carry a known rate and are not held out.  Held-out rows (creation time
in whole epoch seconds divisible by 5) are never used for training, so
accuracy measured on them is honest.  Every row gets a prediction, also
rows without text, from the label alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.operators.tables import materialize
from reelflow.plans.vendor import conformed_reviews, latest_review_versions
from reelflow.sources import read_landed

HASH_FEATURES = 1 << 16


def review_tokens(text: Column, label: Column) -> Column:
    """Lower-cased word tokens of the text plus one token for the label."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    label_token = F.concat(F.lit("label="), F.lower(F.coalesce(label, F.lit("none"))))
    return F.filter(F.concat(words, F.array(label_token)), lambda w: w != F.lit(""))


def held_out(created_at: Column) -> Column:
    """Rows kept out of training: whole epoch seconds divisible by 5."""
    return F.pmod(F.unix_seconds(created_at), F.lit(5)) == 0


def fit_rate_model(training: DataFrame) -> PipelineModel:
    """Fit on rows with ``tokens`` and ``rate`` in 1-5."""
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features",
                labelCol="target",
                family="multinomial",
                maxIter=30,
                regParam=0.002,
                elasticNetParam=0.0,
            ),
        ]
    )
    return pipeline.fit(training.withColumn("target", (F.col("rate") - 1).cast("double")))


#: Predicted where no review carries a rate to learn from.
MIDDLE_RATE = 3


def impute_review_rate(latest: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """One row per current review row: key, stored rate, held_out and an
    integer predicted rate 1-5 (never NULL).

    Without ``model`` one is fitted on the rows that are not held out and
    carry a rate in 1-5; a fitted model can be saved with ``model.save`` and
    passed in later runs (``PipelineModel.load``) to skip fitting."""
    rows = materialize(latest.select(
        "movie_title",
        "book_name",
        "created_at",
        "rate",
        held_out(F.col("created_at")).alias("held_out"),
        review_tokens(F.col("text"), F.col("label")).alias("tokens"),
    ))
    if model is None:
        usable = rows.where(~F.col("held_out") & F.col("rate").between(1, 5))
        if usable.isEmpty():
            return rows.drop("tokens").withColumn("predicted_rate", F.lit(MIDDLE_RATE))
        model = fit_rate_model(usable)
    predicted = model.transform(rows)
    return predicted.select(
        "movie_title",
        "book_name",
        "created_at",
        "rate",
        "held_out",
        F.least(F.greatest((F.col("prediction") + 1).cast("int"), F.lit(1)), F.lit(5)).alias("predicted_rate"),
    )


def impute_review_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return impute_review_rate(latest_review_versions(conformed_reviews(read_landed(spark, source_dir, "review_feed"))))
