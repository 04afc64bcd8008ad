"""Streaming updates to hourly totals, the demand mart and surge alerts from order reports and weather readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hubscape.operators.groups import broadcast_if_small, tasks_for
from hubscape.plans.mart import to_mart_schema
from hubscape.plans.orders import (
    AREA,
    AREA_HOUR,
    aggregate_hourly_orders,
    orders_hourly,
    rejected_orders,
)
from hubscape.plans.profiles import outlier_fences
from hubscape.plans.weather import (
    PROVINCE_HOUR,
    WEATHER_MEASURES,
    hourly_weather,
    with_order_join_key,
)
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources.outputs import Output
from hubscape.sources.upserts import UpsertTable
from hubscape.streaming.runner import (
    await_queries,
    replay_table,
    start,
    start_merge_query,
)

ALERTS_START_DATE = "2021-04-01"

_HOUR_SCHEMA = "province string, district string, order_date date, order_hour int"


def hours_table(output: Output) -> UpsertTable:
    """Return the upsert table of hourly order totals."""
    schema = (
        f"{_HOUR_SCHEMA}, reports bigint, demand bigint, last_received_at timestamp_ntz"
    )
    return UpsertTable(output["live_hours"], schema, AREA_HOUR, dated_by="order_date")


def read_live_mart(output: Output) -> DataFrame:
    """Read the current demand mart, excluding unmatched rows."""
    matched_df = (
        _mart_table(output)
        .read(where=F.isnotnull("district"))
        .filter("reading is not null")
    )
    return to_mart_schema(matched_df.select(*AREA_HOUR, "demand", "reading.*"))


def _mart_table(output: Output) -> UpsertTable:
    """Return the mart's state table, which includes hours without a reading and readings without a district."""
    reading_type = "struct<obs_id:bigint,temp_c:double,rain_mm:double,snow_cm:double>"
    schema = f"{_HOUR_SCHEMA}, demand bigint, reading {reading_type}"
    return UpsertTable(
        output["live_mart"],
        schema,
        AREA_HOUR,
        dated_by="order_date",
        shuffled_by=PROVINCE_HOUR,
    )


def alerts_table(output: Output) -> UpsertTable:
    """Return the upsert table of surge alerts, keyed by area and hour."""
    return UpsertTable(
        output["surge_alerts"],
        f"{_HOUR_SCHEMA}, demand bigint, fence double, excess double",
        AREA_HOUR,
    )


def start_hourly_orders_query(
    orders: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :func:`hours_table` from a stream of order reports."""
    return start_merge_query(
        aggregate_hourly_orders(orders),
        hours_table(output).merge,
        output["live_hours_progress"],
        interval,
    )


def quarantine_orders(
    orders: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Append a stream's invalid reports, exactly once, to the Parquet directory ``live_order_quarantine``."""
    writer = (
        rejected_orders(orders)
        .writeStream.format("parquet")
        .option("path", output["live_order_quarantine"].path)
    )
    return start(writer, output["live_order_quarantine_progress"], interval)


def start_surge_alerts_query(
    orders: DataFrame,
    fences: DataFrame,
    output: Output,
    alerts_from: str = ALERTS_START_DATE,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :func:`alerts_table`. Valid counts are non-negative, so alerts are never retracted."""
    table = alerts_table(output)

    def upsert_alerts(hourly_orders: DataFrame, label: str) -> None:
        surges = hourly_orders.join(fences, list(AREA)).filter("demand > fence")
        table.merge(
            surges.selectExpr(
                *AREA_HOUR, "demand", "fence", "demand - fence as excess"
            ),
            label,
        )

    # Valid ISO dates sort lexicographically, so earlier hours can be filtered out before reaching the state store.
    hourly_orders = aggregate_hourly_orders(
        orders.filter(
            F.col("order_date") >= date.fromisoformat(alerts_from).isoformat()
        )
    )
    return start_merge_query(
        hourly_orders, upsert_alerts, output["surge_alerts_progress"], interval
    )


def start_mart_query(
    orders: DataFrame, readings: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the mart (see :func:`read_live_mart`) from order and weather streams.

    Spark cannot join two streams that both emit updates, so one query reads both sources and uses the upsert
    table as its state. Each micro-batch is merged with the existing rows for the affected hours, and each hour's
    latest reading is applied to every district in its province. Only changed rows are written.
    """
    table = _mart_table(output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_orders = aggregate_hourly_orders(
            batch_df.filter("report is not null").select("report.*")
        ).select(*AREA_HOUR, "demand")
        weather = hourly_weather(
            batch_df.filter("reading is not null").select("reading.*")
        )
        weather = with_order_join_key(
            weather.withColumn("reading", F.struct("obs_id", *WEATHER_MEASURES))
        )
        incoming_df = checkpoint(
            hourly_orders.unionByName(
                weather.select(*PROVINCE_HOUR, "reading"), allowMissingColumns=True
            )
        )
        # At most one row per province and calendar hour, regardless of the number of reports and districts.
        affected_keys = checkpoint(incoming_df.groupBy(*PROVINCE_HOUR).count())
        row_count, *date_range = affected_keys.agg(
            F.sum("count"), F.min("order_date"), F.max("order_date")
        ).first()
        if not row_count:
            return
        num_partitions = tasks_for(row_count + table.stored_rows(date_range))
        existing_df = table.read(
            F.col("order_date").between(*date_range),
            broadcast_if_small(affected_keys.drop("count")),
            date_range,
            num_partitions,
        )
        state_df = existing_df.selectExpr(
            "*", "demand as old_demand", "reading.obs_id as old_id"
        )
        # A union of co-partitioned inputs preserves their partitioning, so existing rows are not shuffled again.
        incoming_df, state_df = (
            df.repartition(num_partitions, *PROVINCE_HOUR)
            for df in (incoming_df, state_df)
        )
        changes = (
            incoming_df.unionByName(state_df, allowMissingColumns=True)
            .groupBy(*PROVINCE_HOUR, "district")
            .agg(
                F.sum("demand").alias("demand"),
                *(
                    F.max(name).alias(name)
                    for name in ("reading", "old_demand", "old_id")
                ),
            )
            .withColumn(
                "reading", F.max("reading").over(Window.partitionBy(*PROVINCE_HOUR))
            )
            .filter(
                "demand is distinct from old_demand or reading.obs_id is distinct from old_id"
            )
        )
        table.merge(changes.select(*existing_df.columns), f"batch-{batch_id}")

    combined_stream = orders.select(F.struct("*").alias("report")).unionByName(
        readings.select(F.struct("*").alias("reading")), allowMissingColumns=True
    )
    return start(
        combined_stream.writeStream.foreachBatch(upsert_batch),
        output["live_mart_progress"],
        interval,
    )


def orders_hourly_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream order reports into hourly totals per district; late-arriving reports update their hour's total."""
    output = Output(spark, output_dir)
    orders = replay_table(data_dir, "delivery_orders", output)
    await_queries(
        start_hourly_orders_query(orders, output), quarantine_orders(orders, output)
    )
    return hours_table(output).read()


def demand_mart_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream order reports and weather readings into the demand mart, regardless of arrival order."""
    output = Output(spark, output_dir)
    orders, readings = run_concurrently(
        spark,
        lambda: replay_table(data_dir, "delivery_orders", output),
        lambda: replay_table(data_dir, "weather_obs", output),
    )
    await_queries(start_mart_query(orders, readings, output))
    return read_live_mart(output)


def surge_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alerts_from: str = ALERTS_START_DATE,
) -> DataFrame:
    """Emit an alert as soon as a district's running hourly demand exceeds its historical outlier fence.

    The fences are persisted on the first run so that restarts use the same thresholds.
    """
    output = Output(spark, output_dir)
    history = orders_hourly(spark, data_dir).filter(
        F.col("order_date") < date.fromisoformat(alerts_from)
    )
    fences, orders = run_concurrently(
        spark,
        lambda: output["surge_fences"].reuse_or_build(lambda: outlier_fences(history)),
        lambda: replay_table(data_dir, "delivery_orders", output),
    )
    await_queries(start_surge_alerts_query(orders, fences, output, alerts_from))
    return alerts_table(output).read()
