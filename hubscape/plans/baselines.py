"""Baseline demand models: per-area mean, median and linear regression."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from hubscape.operators.metrics import compare_splits, rank_models, regression_scores
from hubscape.plans.features import (
    SIMPLE_FEATURES,
    split_mart,
    with_calendar_split,
    with_simple_features,
)
from hubscape.plans.mart import demand_mart
from hubscape.plans.orders import AREA, AREA_HOUR
from hubscape.sources.outputs import Output

log = logging.getLogger(__name__)

BASELINES = ("mean", "median", "linear")
PREDICTIONS = tuple(f"{name}_prediction" for name in BASELINES)
TRACE_HOURS = 60

# Linear combinations of the standardised features with variance below this threshold are treated as constant.
_RANK_TOLERANCE = 1e-12


def fit_baselines(train_df: DataFrame) -> DataFrame:
    """Fit the baselines per area, returning ``train_rows``, ``mean``, ``median``, ``intercept`` and ``coefficients``.

    Spark aggregates the centred cross-products, so only one row per area is sent to the Python solver.
    """
    columns = [*SIMPLE_FEATURES, "demand"]
    # Centre constant features to exactly zero so that they get a zero coefficient.
    mean_exprs = (
        f"if(min({name}) = max({name}), min({name}), avg({name}))" for name in columns
    )
    area_means = train_df.groupBy(*AREA).agg(
        F.expr(f"array({', '.join(mean_exprs)}) as means")
    )
    centred_exprs = (
        f"{name} - means[{index}] as centred_{index}"
        for index, name in enumerate(columns)
    )
    product_exprs = (
        f"sum(centred_{row} * centred_{column})"
        for row, column in zip(*np.triu_indices(len(columns)))
    )
    fitted_mean = "aggregate(zip_with(coefficients, means, (c, m) -> coalesce(c * m, 0)), 0d, (a, b) -> a + b)"
    return (
        train_df.join(area_means, list(AREA))
        .selectExpr(*AREA, "demand", *centred_exprs)
        .groupBy(*AREA)
        .agg(
            F.count("*").alias("train_rows"),
            F.avg("demand").alias("mean"),
            F.median("demand").alias("median"),
            F.expr(f"array({', '.join(product_exprs)}) as products"),
        )
        .join(area_means, list(AREA))
        .withColumn(
            "coefficients",
            F.arrow_udf(_solve_least_squares, ArrayType(DoubleType()))("products"),
        )
        .selectExpr(
            *AREA,
            "train_rows",
            "mean",
            "median",
            f"mean - {fitted_mean} as intercept",
            "coefficients",
        )
    )


def _solve_least_squares(products: pa.Array) -> pa.Array:
    """Compute each area's least-squares coefficients from the upper triangle of its centred Gram matrix."""
    size, solutions = len(SIMPLE_FEATURES) + 1, []
    for upper_triangle in products.to_pylist():
        gram = np.zeros((size, size))
        gram[np.triu_indices(size)] = gram.T[np.triu_indices(size)] = upper_triangle
        scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))[:-1]
        eigvals, eigvecs = np.linalg.eigh(gram[:-1, :-1] / np.outer(scale, scale))
        nonzero = eigvals > _RANK_TOLERANCE
        eigvecs = eigvecs / scale[:, None]
        coefficients = eigvecs[:, nonzero] @ (
            gram[:-1, -1] @ eigvecs[:, nonzero] / eigvals[nonzero]
        )
        # The weekday flags are collinear (they sum to 1), so the fit is not unique. Use the minimum-norm solution.
        null_space = np.linalg.qr(eigvecs[:, ~nonzero])[0]
        solutions.append(coefficients - null_space @ (coefficients @ null_space))
    return pa.array(solutions, pa.list_(pa.float64()))


def predict_baselines(mart: DataFrame) -> DataFrame:
    """Fit all baselines on each area's training rows and predict both the train and test splits.

    The mart is scanned twice, so it should be materialised or checkpointed first.
    """
    features = with_simple_features(mart)
    terms = " + ".join(
        f"coefficients[{i}] * {name}" for i, name in enumerate(SIMPLE_FEATURES)
    )
    return features.join(
        fit_baselines(features.filter("split = 'train'")), list(AREA)
    ).selectExpr(
        *AREA_HOUR,
        "demand",
        "mean as mean_prediction",
        "median as median_prediction",
        f"intercept + {terms} as linear_prediction",
        "split",
    )


def unpivot_predictions(predictions: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`predict_baselines` to one row per observation and ``model``."""
    renamed = predictions.withColumnsRenamed(dict(zip(PREDICTIONS, BASELINES)))
    return renamed.unpivot(
        [*AREA, "split", "demand"], list(BASELINES), "model", "prediction"
    )


def get_earliest_hours(predictions: DataFrame, count: int = TRACE_HOURS) -> DataFrame:
    """Return each area's earliest ``count`` rows with a zero-based ``sample_index``."""
    area_window = Window.partitionBy(*AREA).orderBy("order_date", "order_hour")
    return (
        predictions.withColumn("place", F.row_number().over(area_window))
        .filter(f"place <= {count}")
        .selectExpr(
            *AREA,
            "place - 1 as sample_index",
            *(name for name in predictions.columns if name not in AREA),
        )
    )


def baseline_predictions(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Predict held-out hourly demand in every district with the mean, the median and a linear regression."""
    return (
        predict_baselines(split_mart(demand_mart(spark, data_dir, district)))
        .filter("split = 'test'")
        .drop("split")
    )


def baseline_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    district: str | None = None,
) -> DataFrame:
    """Rank each district's three baselines by R2 and RMSLE on the same test set."""
    mart = split_mart(demand_mart(spark, data_dir, district))
    log.info(
        "%d mart rows are left out for a missing temperature",
        mart.filter("temp_c is null").count(),
    )
    test_predictions = unpivot_predictions(
        predict_baselines(mart).filter("split = 'test'")
    )
    scores = regression_scores(test_predictions, [*AREA, "model"], count_as="test_rows")
    return Output(spark, output_dir)["baseline_comparison"].write_table(
        rank_models(scores, AREA, decimals=6)
    )


def linear_demand_coefficients(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Return each district's intercept and linear coefficients for hour, temperature, rain, snow and weekday."""
    features = with_calendar_split(
        with_simple_features(demand_mart(spark, data_dir, district))
    )
    return (
        fit_baselines(features.filter("split = 'train'"))
        .withColumn("term", F.lit(["intercept", *SIMPLE_FEATURES]))
        .withColumn("coefficient", F.array_prepend("coefficients", F.col("intercept")))
        .select(*AREA, F.inline(F.arrays_zip("term", "coefficient")), "train_rows")
    )


def overfit_gap_report(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Compare each baseline's train and test scores per province, including its R2 gain over the mean baseline."""
    predictions = unpivot_predictions(
        predict_baselines(split_mart(demand_mart(spark, data_dir, district)))
    )
    scores = regression_scores(predictions, ["province", "model", "split"]).repartition(
        "province"
    )
    return (
        compare_splits(scores, "model", "mean", within=["province"])
        .groupBy("province", "model")
        .agg(
            *(
                F.expr(
                    f"max({metric}) filter (where split = '{split}') as {split}_{metric}"
                )
                for metric in ("r2", "rmsle")
                for split in ("train", "test")
            ),
            F.max("r2_gap").alias("r2_gap"),
            F.expr("max(r2_gain) filter (where split = 'test') as r2_gain"),
        )
    )


def forecast_trace_first60(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Return actual and predicted demand for each district's earliest 60 test hours."""
    return get_earliest_hours(baseline_predictions(spark, data_dir, district))
