"""Geocode cleaned addresses using an external service."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.plans.geocoding import cleaned_addresses, parse_replies
from hubscape.sources.geocoder import (
    CONCURRENT_CALLS,
    TIMEOUT_SECONDS,
    Geocoder,
    HttpGeocoder,
    call_geocoder,
)
from hubscape.sources.outputs import Output

URL_SETTING = "spark.hubscape.geocoder.url"

# Spark redacts config values from its logs when the key contains "secret".
HEADER_SETTINGS = "spark.hubscape.geocoder.secretHeader."

ADDRESSES_PER_BATCH = 100_000


def build_geocoder(spark: SparkSession) -> HttpGeocoder:
    """Build a geocoder client from the session's :data:`URL_SETTING` and the headers under :data:`HEADER_SETTINGS`."""
    settings = spark.conf.getAll
    if URL_SETTING not in settings:
        raise ValueError(f"set {URL_SETTING} to the address of the geocoding service")
    header_keys = [key for key in settings if key.startswith(HEADER_SETTINGS)]
    headers = {key.removeprefix(HEADER_SETTINGS): settings[key] for key in header_keys}
    return HttpGeocoder(settings[URL_SETTING], headers)


def resolve_addresses(
    addresses: DataFrame,
    geocoder: Geocoder,
    output: Output,
    concurrency: int = CONCURRENT_CALLS,
    timeout: float = TIMEOUT_SECONDS,
    wave_addresses: int = ADDRESSES_PER_BATCH,
) -> DataFrame:
    """Geocode each distinct ``query_text`` once and return the responses in the ``geocode_replies`` schema.

    Requests are billed, so they run in batches whose responses are persisted under ``output``. An executor failure
    or a restart repeats at most the current batch.
    """

    def assign_batches() -> DataFrame:
        queries = addresses.select("query_text").distinct()
        num_batches = max(1, math.ceil(queries.count() / wave_addresses))
        return queries.withColumn(
            "wave", F.pmod(F.xxhash64("query_text"), num_batches)
        ).hint("rebalance", "wave")

    plan = output["addresses"].reuse_or_build(assign_batches, partition_by=["wave"])
    sinks = [
        output["replies"][f"wave-{batch}"]
        for batch in range((plan.agg(F.max("wave")).first()[0] or 0) + 1)
    ]
    for batch, sink in enumerate(sinks):
        if not sink.exists():
            responses = call_geocoder(
                plan.filter(f"wave = {batch}"), geocoder, concurrency, timeout
            )
            sink.write_table(responses.withColumn("fetched_at", F.localtimestamp()))
    return output.spark.read.parquet(*(sink.current() for sink in sinks)).selectExpr(
        "xxhash64(query_text, fetched_at) as request_id",
        "query_text",
        "fetched_at",
        "reply_body",
    )


def geocode_service_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geocoder: Geocoder | None = None,
    reply_log: str | None = None,
) -> DataFrame:
    """Geocode all cleaned store and housing addresses. Failed requests produce no coordinates.

    If ``reply_log`` is set to the directory of a ``geocode_replies`` table, the raw responses are appended to it.
    """
    geocoder = geocoder or build_geocoder(spark)
    addresses = cleaned_addresses(spark, data_dir).selectExpr(
        "clean_address as query_text"
    )
    with Output(spark, output_dir)["geocoder_calls"].resumable_run(
        data_dir
    ) as run_output:
        responses = resolve_addresses(addresses, geocoder, run_output)
        if reply_log is not None:
            responses.write.parquet(reply_log, mode="append")
    return parse_replies(responses).drop("request_id", "fetched_at")
