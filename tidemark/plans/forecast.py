"""Direction forecast jobs: folds, splits, scaling, PCA, decision rules and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import forecast as fc
from tidemark.operators import indicator_tables as tables
from tidemark.operators.indicators import LABEL_HORIZONS
from tidemark.plans.indicators import forecast_bars
from tidemark.sources import bars as src


def forecast_rules(spark: SparkSession, root: str) -> DataFrame:
    """Decision rules applied to stand-in probabilities on each symbol's latest feature row."""
    features = tables.forecast_features(forecast_bars(spark, root), ["symbol", "ts", "close", "volatility"])
    latest = fc.latest_rows(features, ["close", "volatility"])
    df = latest.withColumn("p", fc.stand_in_probability(F.col("close")))
    return fc.with_forecast_rules(df).select(
        "symbol", "p", "confidence", "signal", "entry", "exit", "stop_loss", "profit", "loss"
    )


def classification_scores(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class F1 and accuracy of stand-in predictions per symbol and horizon."""
    labels = [f"{name}_{h}" for name in ("label", "known") for h in LABEL_HORIZONS]
    rows = fc.horizon_rows(tables.forecast_features(forecast_bars(spark, root), ["symbol", "close", *labels]))
    pred = rows.withColumn(
        "prediction", (fc.stand_in_probability(F.col("close")) > 0.5).cast("int")
    )
    out = fc.confusion_scores(pred, ["symbol", "horizon"])
    return out.select(
        "symbol", F.col("horizon").cast("int").alias("horizon"), "rows", "tp", "fp", "fn", "tn", "f1", "accuracy"
    )


def time_series_folds(spark: SparkSession, root: str, gap: int = 0) -> DataFrame:
    """Five expanding train/test folds per symbol, in time order."""
    return tables.forecast_series(forecast_bars(spark, root), fc.folds_of(gap), fc.FOLD_SCHEMA)


def momentum_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily momentum indicator rows with the next-bar label and no missing model input."""
    bars = src.curated_bars(spark, root).where(F.col("interval") == "1d")
    return fc.momentum_training_rows(tables.momentum_indicators(bars, with_label=True))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Chronological 80/20 train/test split of each symbol's momentum training rows."""
    rows = momentum_training_rows(spark, root)
    return fc.holdout_split(rows).select("symbol", "ts", "label_1", "role")


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean-imputed, standardised 25 forecast features per symbol."""
    return tables.forecast_series(forecast_bars(spark, root), fc.scaled(), fc.STANDARD_SCHEMA)


def pca_components(spark: SparkSession, root: str) -> DataFrame:
    """Explained-variance ratios per symbol and the components that reach 95%."""
    return fc.explained_variance(standardized_features(spark, root))


def projected_features(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's standardised features expressed in the principal components that are kept."""
    return fc.project(standardized_features(spark, root))
