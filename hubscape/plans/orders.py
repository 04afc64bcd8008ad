"""Raw order reports: validation, hourly totals and fleet-sizing quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.parsing import parse_date
from hubscape.operators.groups import evaluate_once
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_table

AREA = ("province", "district")
AREA_HOUR = (*AREA, "order_date", "order_hour")

# "Food": the business sector that all order categories belong to.
SECTOR = "음식"

LATE_AFTER_HOURS = 24
FLEET_PERCENTS = (25, 50, 75, 90, 99)


def order_outcome(order_date: Column) -> Column:
    """Return ``valid`` or the first rejection reason for a raw report, given its parsed ``order_date``."""
    return (
        F.when(order_date.isNull(), "bad_date")
        .when(
            F.expr("order_hour is null or order_hour not between 0 and 23"), "bad_hour"
        )
        .when(F.expr("province is null or district is null"), "no_place")
        .when(F.expr("order_count < 0"), "negative_count")
        .otherwise("valid")
    )


def rejected_orders(orders: DataFrame) -> DataFrame:
    """Return the invalid reports unchanged, with the rejection reason in ``outcome``."""
    return evaluate_once(
        orders, outcome=order_outcome(parse_date("order_date"))
    ).filter("outcome != 'valid'")


def aggregate_hourly_orders(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate valid reports per area and hour into ``reports``, ``demand`` and ``last_received_at``.

    Also supports streaming input. Partial aggregation before the shuffle avoids skew: even a district with a third
    of all reports reduces to one row per calendar hour. A valid date has only one string representation,
    so dates can be parsed once per group rather than once per report.
    """
    totals = (
        orders.filter(
            "order_hour between 0 and 23 and province is not null and district is not null"
        )
        .filter("order_count is null or order_count >= 0")
        .groupBy(*AREA_HOUR, *extra_keys)
        .agg(
            F.count("*").alias("reports"),
            F.sum(F.zeroifnull("order_count")).alias("demand"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    parsed = evaluate_once(totals, order_date=parse_date("order_date"))
    return parsed.filter("order_date is not null").select(*totals.columns)


def aggregate_orders_with_rejects(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute hourly ``demand`` (as in :func:`aggregate_hourly_orders`) and :func:`rejected_orders` in one scan."""
    validated = evaluate_once(orders, outcome=order_outcome(parse_date("order_date")))
    rejected_struct = F.when(
        F.col("outcome") != "valid", F.struct(*validated.columns)
    ).alias("rejected")
    demand = F.sum(F.expr("if(outcome = 'valid', zeroifnull(order_count), 0)")).alias(
        "demand"
    )
    totals = checkpoint(
        validated.groupBy(*AREA_HOUR, rejected_struct).agg(
            F.count("*").alias("reports"), demand
        )
    )
    hourly_orders = totals.filter("rejected is null").withColumn(
        "order_date", F.col("order_date").cast("date")
    )
    rejected = totals.filter("rejected is not null").selectExpr(
        "inline(array_repeat(rejected, int(reports)))"
    )
    return hourly_orders.select(*AREA_HOUR, "demand"), rejected


def orders_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw order reports into one row per district and hour."""
    hourly_orders = aggregate_hourly_orders(
        read_table(spark, data_dir, "delivery_orders")
    )
    return hourly_orders.select(
        *AREA_HOUR, F.lit(SECTOR).alias("sector"), "reports", "demand"
    )


def order_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count accepted, late and rejected reports per received date, and quarantine the rejected ones."""
    orders = read_table(spark, data_dir, "delivery_orders")
    output = Output(spark, output_dir)
    deadline = f"timestampadd(hour, order_hour + {LATE_AFTER_HOURS}, cast(order_date as timestamp_ntz))"
    report = (
        evaluate_once(orders, order_date=parse_date("order_date"))
        .withColumn("outcome", order_outcome(F.col("order_date")))
        .groupBy(F.to_date("received_at").alias("received_date"), "outcome")
        .agg(
            F.count("*").alias("reports"),
            F.sum(F.zeroifnull("order_count")).alias("order_total"),
            F.expr(f"count_if(outcome = 'valid' and received_at > {deadline})").alias(
                "late_reports"
            ),
        )
    )
    stored_report, _ = run_concurrently(
        spark,
        lambda: output["order_outcomes"].write_table(report),
        lambda: output["order_quarantine"].write_table(rejected_orders(orders)),
    )
    return stored_report


def demand_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of hourly district demand per province and hour of day, for fleet sizing.

    A mergeable sketch keeps the rank error under 0.05% without moving a province's rows to a single task.
    """
    estimates = F.percentile_approx(
        "demand", [percent / 100 for percent in FLEET_PERCENTS], 2000
    )
    return (
        orders_hourly(spark, data_dir)
        .groupBy("province", "order_hour")
        .agg(F.count("*").alias("n"), estimates.alias("estimate"))
        .withColumn("percent", F.lit(list(FLEET_PERCENTS)))
        .select(
            "province", "order_hour", "n", F.inline(F.arrays_zip("percent", "estimate"))
        )
        .select("province", "order_hour", "percent", "n", "estimate")
    )
