"""Load delivered CSV files into typed tables.

Each loader writes its table and a quarantine table of rejected files and records, with the reason. A bad file
never blocks the others, and loads are idempotent because they overwrite the table. A loader's ``files`` are
whole files or their lines, as returned by :mod:`hubscape.sources.deliveries`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.parsing import (
    parse_plain_decimal,
    parse_date,
    parse_hour,
    parse_minute_timestamp,
    parse_unsigned_bigint,
    parse_unsigned_int,
)
from hubscape.functions.text import empty_to_null, trim_white_space
from hubscape.operators.groups import evaluate_once, top_rows
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources.deliveries import (
    parse_feed_records,
    field,
    decode_files,
    split_records,
)
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_for_parsing, read_table

# Folders to search for a file, in priority order.
FOLDERS = ("primary", "fallback")

# Identifies the source record of an output row.
RECORD_KEY = ("file_id", "record_index")

_QUARANTINE_COLUMNS = (
    "file_id",
    "folder",
    "file_name",
    "fault as reason",
    "missing",
    "header as columns_found",
)


def load_orders(files: DataFrame, output: Output) -> DataFrame:
    """Load the valid records from headerless order files."""
    columns = {
        "order_date": parse_date(field("order_date")),
        "order_hour": parse_hour(field("order_hour")),
        **{name: field(name) for name in ("category", "province", "district")},
        "order_count": parse_unsigned_bigint(field("order_count")),
    }
    error_expr = (
        F.when(F.isnull("order_date"), "bad_date")
        .when(F.isnull("order_hour"), "bad_hour")
        .when(F.isnull("province") | F.isnull("district"), "no_place")
        .when(F.isnull("order_count") & field("order_count").isNotNull(), "bad_count")
    )
    return _load_feed(
        files,
        output,
        "orders",
        columns,
        lambda df: df.select(*RECORD_KEY, *columns),
        error_expr,
    )


def load_weather(files: DataFrame, output: Output) -> DataFrame:
    """Load weather readings. Blank rain and snow default to zero; a blank temperature stays null."""
    headers = {"temp_c": "기온(°C)", "rain_mm": "강수량(mm)", "snow_cm": "적설(cm)"}

    def transform(df: DataFrame) -> DataFrame:
        return df.select(*RECORD_KEY, *_station_hour_columns(), *headers).fillna(
            0.0, ["rain_mm", "snow_cm"]
        )

    return _load_feed(
        files, output, "weather", _parse_reading(headers), transform, _bad_time_error()
    )


def load_visibility(
    files: DataFrame, output: Output, folders: Sequence[str] = FOLDERS
) -> DataFrame:
    """Load visibility readings, taking each file name from the first of ``folders`` that contains it."""
    files = files.filter(
        (F.col("feed") == "visibility") & F.col("folder").isin(*folders)
    )
    priority_order = [
        F.array_position(F.lit(list(folders)), F.col("folder")),
        F.desc("file_id"),
    ]
    # Select only the ids to keep file contents out of the sort.
    selected_ids = top_rows(files, ["file_name"], priority_order).select("file_id")
    selected_files = files.join(selected_ids, "file_id", "left_semi")

    def transform(df: DataFrame) -> DataFrame:
        return df.select(
            *RECORD_KEY, "folder", *_station_hour_columns(), "visibility_10m"
        )

    return _load_feed(
        selected_files,
        output,
        "visibility",
        _parse_reading({"visibility_10m": "시정(10m)"}),
        transform,
        _bad_time_error(),
    )


def load_stores(files: DataFrame, output: Output) -> DataFrame:
    """Load store list entries, preserving their text exactly as delivered."""
    columns = {
        "category": field("카테고리"),
        "store_name": field("가게명"),
        "address": field("주소"),
    }
    return _load_feed(
        files,
        output,
        "stores",
        columns,
        lambda df: df.select(*RECORD_KEY, "encoding", *columns),
    )


def load_apartments(files: DataFrame, output: Output) -> DataFrame:
    """Load complexes from housing register files. Unparseable numbers become null and the record is kept."""
    columns = {
        "address": field("주소"),
        "complex_name": field("단지명_공시가격"),
        "building_count": parse_unsigned_int(field("동수")),
        "households": parse_plain_decimal(field("세대수")),
    }
    return _load_feed(
        files,
        output,
        "apartments",
        columns,
        lambda df: df.select(*RECORD_KEY, "encoding", *columns),
    )


def load_footfall(files: DataFrame, output: Output) -> DataFrame:
    """Load footfall as one row per record and measure, partitioned by year. Each file's header defines its measures."""
    columns = {
        "district": empty_to_null(trim_white_space(field("CTY_NM"))),
        "etl_ymd": field("ETL_YMD"),
        "time_cd": parse_unsigned_int(field("TIME_CD")),
        "measures": F.expr(
            "filter(arrays_zip(header, fields), named -> contains(named.header, 'CNT'))"
        ),
    }

    def unpivot_measures(df: DataFrame) -> DataFrame:
        id_columns = [*RECORD_KEY, "file_year", "district", "etl_ymd", "time_cd"]
        unpivoted = df.selectExpr(*id_columns, "inline(measures) as (measure, people)")
        return unpivoted.withColumn("people", parse_plain_decimal("people"))

    error_expr = F.when(F.isnull("district"), "no_district")
    return _load_feed(
        files,
        output,
        "footfall",
        columns,
        unpivot_measures,
        error_expr,
        partition_by=["file_year"],
    )


def _parse_reading(headers: dict[str, str]) -> dict[str, Column]:
    measures = {
        name: parse_plain_decimal(field(header)) for name, header in headers.items()
    }
    return {
        "province": field("지점명"),
        "observed_at": parse_minute_timestamp(field("일시")),
        **measures,
    }


def _station_hour_columns() -> list[Column | str]:
    return [
        "province",
        F.to_date("observed_at").alias("obs_date"),
        F.hour("observed_at").alias("obs_hour"),
    ]


def _bad_time_error() -> Column:
    return F.when(F.isnull("observed_at"), "bad_time")


def _load_feed(
    files: DataFrame,
    output: Output,
    feed: str,
    columns: dict[str, Column],
    transform: Callable[[DataFrame], DataFrame],
    error_expr: Column | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Parse a feed once into ``columns``, write the valid rows after applying ``transform`` and quarantine the rest."""

    def parse(records: DataFrame) -> DataFrame:
        parsed = evaluate_once(records, **columns)
        return (
            parsed
            if error_expr is None
            else parsed.withColumn("fault", F.coalesce("fault", error_expr))
        )

    rejection_expr = f"if(fault is null, null, struct({', '.join(_QUARANTINE_COLUMNS)}, record_index, record)) as refusal"
    records = parse_feed_records(
        files,
        feed,
        parse,
        [*RECORD_KEY, "folder", "file_year", "encoding", *columns, rejection_expr],
    )
    rejected = records.filter("refusal is not null").select("refusal.*")
    table, _ = run_concurrently(
        files.sparkSession,
        lambda: output[feed].write_table(
            transform(records.filter("refusal is null")), partition_by
        ),
        lambda: output[f"{feed}_quarantine"].write_table(rejected),
    )
    return table


def audit_files(files: DataFrame, output: Output) -> DataFrame:
    """Validate each file, count its valid and malformed records, and quarantine rejected files."""
    audit = checkpoint(
        split_records(decode_files(files))
        .groupBy(
            "file_id",
            "feed",
            "folder",
            "file_name",
            "encoding",
            "status",
            "missing",
            "header",
        )
        .agg(
            F.expr(
                "if(status = 'ok', count_if(record is not null and fault is null), null) as good_records"
            ),
            F.expr("if(status = 'ok', count(fault), null) as bad_records"),
        )
    )
    rejected = audit.filter("status != 'ok'").withColumnRenamed("status", "fault")
    output["file_quarantine"].write_table(
        rejected.selectExpr("feed", *_QUARANTINE_COLUMNS)
    )
    return audit.select(
        "file_id",
        "feed",
        "encoding",
        "status",
        "missing",
        "good_records",
        "bad_records",
    )


def _ingest(
    loader: Callable, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return loader(
        read_table(spark, data_dir, "csv_files"), Output(spark, output_dir)
    ).drop("record_index")


def csv_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit every delivered CSV file: detect its encoding, check required columns and count malformed records."""
    return audit_files(
        read_for_parsing(spark, data_dir, "csv_files"), Output(spark, output_dir)
    )


def order_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load headerless order files by column position into a typed table."""
    return _ingest(load_orders, spark, data_dir, output_dir)


def weather_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CP949 weather files with Korean headers into typed hourly readings."""
    return _ingest(load_weather, spark, data_dir, output_dir)


def visibility_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load visibility files from the preferred folder, falling back to a second folder and a second encoding."""
    return _ingest(load_visibility, spark, data_dir, output_dir)


def store_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load UTF-8 or CP949 store lists, rejecting files without a name or address column."""
    return _ingest(load_stores, spark, data_dir, output_dir)


def apartment_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CP949 or UTF-8 housing register files into a typed table."""
    return _ingest(load_apartments, spark, data_dir, output_dir)


def footfall_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load yearly footfall files with padded headers and varying measures into one long-format table."""
    return _ingest(load_footfall, spark, data_dir, output_dir)
