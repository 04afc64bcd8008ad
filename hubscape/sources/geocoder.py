"""Call an external geocoding service from the executors with bounded concurrency."""

import http.client
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

# Takes an address and a timeout in seconds; returns the response body or raises.
Geocoder = Callable[[str, float], str]

CONCURRENT_CALLS = 15
TIMEOUT_SECONDS = 5.0


@dataclass(frozen=True)
class HttpGeocoder:
    """Geocoding client that sends ``GET url?query=<address>``. Pass credentials in ``headers``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(self, address: str, timeout: float) -> str:
        url = (
            self.url
            + ("&" if "?" in self.url else "?")
            + urllib.parse.urlencode({"query": address})
        )
        request = urllib.request.Request(url)
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.read().decode("utf-8")


def call_geocoder(
    addresses: DataFrame,
    geocoder: Geocoder,
    concurrency: int = CONCURRENT_CALLS,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Geocode each ``query_text`` and return it with its ``reply_body``, which is null if the request failed.

    At most ``concurrency`` requests are in flight across the cluster. Every action on the result calls the
    service again, so write it to storage immediately.
    """
    num_cores = addresses.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        count
        for count in range(1, min(concurrency, num_cores) + 1)
        if concurrency % count == 0
    )

    def try_geocode(address: str) -> str | None:
        try:
            return geocoder(address, timeout)
        except (OSError, http.client.HTTPException, UnicodeError):
            return None

    def geocode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(concurrency // num_partitions) as pool:
            for batch in batches:
                responses = list(pool.map(try_geocode, batch["query_text"].to_pylist()))
                yield batch.append_column(
                    "reply_body", pa.array(responses, pa.string())
                )

    partitioned_queries = addresses.select("query_text").repartition(
        num_partitions, "query_text"
    )
    return partitioned_queries.mapInArrow(
        geocode_partition, "query_text string, reply_body string"
    )
