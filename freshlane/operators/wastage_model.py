"""A model of a report's wastage percent from what is known before the waste is.

Linear regression on the item, the place, the season, the grade, the time of year, the
amount and the prices. Weights wasted, costs and flags are never inputs. The model is a
plain Spark ML pipeline: save it with ``save`` and score new reports with
``PipelineModel.load`` and :func:`predict`.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ["vegetable", "top_district", "season", "quality_grade"]
AMOUNTS = ["production_kg", "farmer_price", "market_price", "buyer_price"]
CUTOFF = "2024-10-01"


def usable(silver: DataFrame) -> DataFrame:
    """Reports whose percent is known and possible."""
    return silver.where(F.col("wastage_percent").between(0, 100))


def is_training(cutoff: str = CUTOFF) -> Column:
    """Reports dated before the cutoff; those without a date are not."""
    return F.coalesce(F.col("report_date") < F.lit(cutoff).cast("date"), F.lit(False))


def known_before(silver: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """The model's inputs without nulls: missing amounts are 0 and marked as missing."""
    angle = F.coalesce(F.dayofyear("report_date"), F.lit(0)) * F.lit(2 * math.pi / 365.25)
    amounts = []
    for name in AMOUNTS:
        value = F.col(name).cast("double")
        # Amounts span many powers of ten, and some are negative by mistake.
        amounts.append(F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0)).alias(f"x_{name}"))
        amounts.append(value.isNull().cast("double").alias(f"no_{name}"))
    return silver.select(
        "id", "wastage_percent", F.col("wastage_percent").cast("double").alias("y"), is_training(cutoff).alias("is_training"),
        # Names of features may not be empty, but values may.
        *[F.coalesce(F.concat(F.lit("is "), name), F.lit("missing")).alias(name) for name in NAMES],
        F.sin(angle).alias("x_sin"), F.cos(angle).alias("x_cos"), *amounts,
    )


def fit_wastage_model(silver: DataFrame, cutoff: str = CUTOFF) -> PipelineModel:
    """Fit on the reports dated before the cutoff; fails if none is usable.

    Names seen in no training report count as unknown. The names themselves (items,
    districts) are held by the model, so they should be few against the reports.
    """
    rows = known_before(usable(silver).where(is_training(cutoff)))
    if rows.isEmpty():
        raise ValueError(f"no report before {cutoff} has a wastage percent from 0 to 100")
    indexes, codes = [f"i_{name}" for name in NAMES], [f"c_{name}" for name in NAMES]
    numbers = [c for c in rows.columns if c.startswith(("x_", "no_"))]
    return Pipeline(stages=[
        StringIndexer(inputCols=NAMES, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=codes, handleInvalid="keep"),
        VectorAssembler(inputCols=codes + numbers, outputCol="features"),
        # The slight penalty settles columns that follow from each other, such as all names of one kind.
        LinearRegression(featuresCol="features", labelCol="y", predictionCol="raw_prediction", regParam=1e-6),
    ]).fit(rows)


def predict(model: PipelineModel, silver: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """id, is_training, actual_percent and predicted_percent (0 to 100) of every usable report."""
    return model.transform(known_before(usable(silver), cutoff)).select(
        "id", "is_training", F.col("wastage_percent").alias("actual_percent"),
        F.greatest(F.lit(0.0), F.least(F.lit(100.0), "raw_prediction")).alias("predicted_percent"),
    )
