from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from hubscape.plans import baselines
from hubscape.plans.features import SIMPLE_FEATURES
from hubscape.plans.mart import demand_mart
from hubscape.plans.pooled_model import pooled_demand_forecast, predict_all_areas
from hubscape.session import checkpoint
from hubscape.sources.outputs import Output
from tests import awkward_tables
from tests.support import assert_same_rows, records, query_sql_table, write_tables

AREA_COLUMNS = ["province", "district"]
KEY_COLUMNS = [*AREA_COLUMNS, "order_date", "order_hour"]
MODELS = ["mean", "median", "linear"]


def fit_reference_baselines(data_dir: str, mart: str = "demand_mart") -> pd.DataFrame:
    """The usable hours of areas that can be trained, with the three baselines fitted by the pseudo-inverse."""
    hours = query_sql_table(data_dir, mart).to_pandas().dropna()
    days = pd.to_datetime(hours.order_date)
    hours["split"] = np.where(
        (days.dt.dayofyear + hours.order_hour) % 5 == 0, "test", "train"
    )
    hours[list(SIMPLE_FEATURES[4:])] = np.eye(7)[days.dt.weekday]
    areas = []
    for _, area in hours.groupby(AREA_COLUMNS):
        x = area[list(SIMPLE_FEATURES)].to_numpy(float)
        train = (area.split == "train").to_numpy()
        if train.any():
            y = area.demand[train]
            x = x - x[train].mean(axis=0)
            linear = (
                y.mean()
                + x @ np.linalg.pinv(x[train], 1e-10) @ (y - y.mean()).to_numpy()
            )
            areas.append(area.assign(mean=y.mean(), median=y.median(), linear=linear))
    return pd.concat(areas)


@pytest.fixture(scope="module", params=["sample", "built"])
def learnable_dir(request, tiny_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return tiny_dir
    return write_tables(
        tmp_path_factory.mktemp("rhythm"), **awkward_tables.peak_demand_tables()
    )


@pytest.fixture(scope="module")
def output(spark, learnable_dir, tmp_path_factory) -> Output:
    return Output(spark, str(tmp_path_factory.mktemp("models")))


def r2(demand, prediction) -> float | None:
    return (
        float(1 - np.square(demand - prediction).mean() / demand.var(ddof=0))
        if demand.nunique() > 1
        else None
    )


def rmsle(demand, prediction) -> float | None:
    return (
        float(
            np.sqrt(np.square(np.log1p(demand) - np.log1p(prediction.clip(0))).mean())
        )
        if len(demand)
        else None
    )


def test_baseline_predictions_and_their_trace(spark, data_dir):
    test = (
        fit_reference_baselines(data_dir)
        .query("split == 'test'")
        .sort_values(KEY_COLUMNS)
    )
    test = test[[*KEY_COLUMNS, "demand", *MODELS]].rename(
        columns={name: f"{name}_prediction" for name in MODELS}
    )
    assert_same_rows(
        records(baselines.baseline_predictions(spark, data_dir)),
        test.to_dict("records"),
        1e-8,
    )
    trace = test.assign(sample_index=test.groupby(AREA_COLUMNS).cumcount()).query(
        "sample_index < 60"
    )
    assert_same_rows(
        records(baselines.forecast_trace_first60(spark, data_dir)),
        trace.to_dict("records"),
        1e-8,
    )


def test_coefficients_reproduce_the_fit_with_least_norm(spark, data_dir):
    terms = (
        baselines.linear_demand_coefficients(spark, data_dir)
        .toPandas()
        .groupby(AREA_COLUMNS)
    )
    areas = (
        fit_reference_baselines(data_dir)
        .query("split == 'train'")
        .groupby(AREA_COLUMNS)
    )
    assert terms.groups.keys() == areas.groups.keys()
    for key, area in areas:
        fit = terms.get_group(key).set_index("term")
        x = area[list(SIMPLE_FEATURES)]
        slopes = fit.coefficient[list(SIMPLE_FEATURES)]
        assert set(fit.train_rows) == {len(area)}
        assert np.allclose(fit.coefficient["intercept"] + x @ slopes, area.linear)
        assert abs(slopes.iloc[4:].sum()) < 1e-9 and np.allclose(
            slopes[x.nunique() == 1], 0
        )


def test_baselines_are_scored_and_ranked_per_area(spark, data_dir, tmp_path):
    expected = []
    for key, area in (
        fit_reference_baselines(data_dir).query("split == 'test'").groupby(AREA_COLUMNS)
    ):
        rows = [
            {
                "model": name,
                "r2": r2(area.demand, area[name]),
                "rmsle": rmsle(area.demand, area[name]),
            }
            for name in MODELS
        ]
        for score, sign in (("r2", -1), ("rmsle", 1)):
            best_first = sorted(
                rows, key=lambda row: (sign * round(row[score] or 0, 6), row["model"])
            )
            for rank, row in enumerate(best_first, 1):
                row[f"{score}_rank"] = rank
        expected += [
            {**dict(zip(AREA_COLUMNS, key)), "test_rows": len(area), **row}
            for row in rows
        ]
    assert_same_rows(
        records(baselines.baseline_model_comparison(spark, data_dir, str(tmp_path))),
        expected,
    )
    assert_same_rows(
        records(Output(spark, str(tmp_path))["baseline_comparison"].read_table()),
        expected,
    )


def test_overfitting_gap_pools_each_province(spark, data_dir):
    def shortened(score, hours, model: str, split: str):
        part = hours[hours.split == split]
        value = score(part.demand, part[model])
        return None if value is None else round(value, 4)

    def difference(a, b):
        return None if None in (a, b) else a - b

    expected = []
    for province, hours in fit_reference_baselines(data_dir).groupby("province"):
        for model in MODELS:
            row = {
                f"{split}_{f.__name__}": shortened(f, hours, model, split)
                for split in ("train", "test")
                for f in (r2, rmsle)
            }
            row["r2_gap"] = difference(row["train_r2"], row["test_r2"])
            row["r2_gain"] = difference(
                row["test_r2"], shortened(r2, hours, "mean", "test")
            )
            expected.append({"province": province, "model": model, **row})
    assert_same_rows(records(baselines.overfit_gap_report(spark, data_dir)), expected)


def test_a_short_or_missing_history_borrows_the_rhythm_of_other_districts(spark):
    hours = spark.range(3 * 24 * 40).selectExpr(
        "'province' as province",
        "array('old', 'young', 'new')[int(id % 3)] as district",
        "date_add(date '2021-01-01', int(id div 72)) as order_date",
        "int(id div 3 % 24) as order_hour",
        "if(order_hour between 17 and 20, 9, 1) * if(district = 'young', 50, 10) as demand",
        *(f"0d as {measure}" for measure in ("temp_c", "rain_mm", "snow_cm")),
    )
    is_known = "district = 'old' or (district = 'young' and order_date = '2021-01-01' and order_hour % 4 = 0)"
    mart = checkpoint(
        hours.withColumn("split", F.expr(f"if({is_known}, 'train', 'test')"))
    )
    found = predict_all_areas(mart).toPandas()
    young, new = (found[found.district == name] for name in ("young", "new"))
    assert np.allclose(young.prediction, young.demand, rtol=0.1)
    assert len(new) == 24 * 40 and new.prediction.corr(new.demand) > 0.99
