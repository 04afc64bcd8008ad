"""Pooled forecasts for districts with little or no history (cold start)."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.operators.pooled_trees import TreeSettings
from hubscape.plans.features import split_mart, with_simple_features
from hubscape.plans.forecasts import ACTUAL_HOUR, training_set
from hubscape.plans.mart import demand_mart
from hubscape.plans.orders import AREA

POOLED_FOREST_SETTINGS = TreeSettings(trees=30, max_depth=8, min_leaf_rows=20)


def predict_all_areas(mart: DataFrame) -> DataFrame:
    """Predict every test row of a checkpointed, split mart. Areas without training data use the median level."""
    features = with_simple_features(mart)
    model = training_set(features.filter("split = 'train'")).fit(POOLED_FOREST_SETTINGS)
    median_level = model.levels.agg(F.median("level")).first()[0] or 0.0
    levels = (
        features.select(*AREA)
        .distinct()
        .join(model.levels, list(AREA), "left")
        .fillna(median_level, ["level"])
    )
    return (
        replace(model, levels=levels)
        .predict(features.filter("split = 'test'"))
        .select(*ACTUAL_HOUR, "prediction")
    )


def pooled_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out hourly demand for all districts, including new ones, with one small pooled forest."""
    return predict_all_areas(split_mart(demand_mart(spark, data_dir)))
