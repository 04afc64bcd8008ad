"""Read and write Zstandard-compressed web archives (WARC) as DataFrames."""

import io
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.llm import warc_format
from hubscape.llm.execution import map_rows, bloom_prefilter, materialize
from hubscape.operators.groups import lookup_join
from hubscape.sources import filesystem

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256 * 2**20,
    max_loaded_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` as rows of ``archive`` plus the :class:`warc_format.Record` fields.

    Frame checksums, the version, header syntax, required fields, lengths and digests are validated. Invalid records
    are returned as rows with an ``error`` and never fail the job. Empty files and directories yield no records.

    Archives are not split across tasks. Spark loads those up to ``max_loaded_bytes`` from any storage it supports.
    Larger ones are streamed record by record through Arrow's file systems (local, HDFS, S3, GCS).
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    small_files = files.filter(F.col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    large_files = files.filter(F.col("length") > max_loaded_bytes).select(
        "path", F.lit(None).cast("binary")
    )

    def read_records(archives: Iterator) -> Iterator[tuple]:
        for archive in archives:
            with (
                _open_stream(archive.path)
                if archive.content is None
                else io.BytesIO(archive.content)
            ) as stream:
                yield from (
                    (archive.path, *record)
                    for record in warc_format.read_archive(stream, max_record_bytes)
                )

    return map_rows(
        small_files.union(large_files),
        read_records,
        f"archive string, {warc_format.RECORD_TYPE}",
    )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 64 * 2**20,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in a new directory at ``path``.

    The payload is the UTF-8 encoded HTML, with no size limit, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record and the rest get revisit records.
    Null ids sort last, and rows with the same id and payload produce duplicate records. A missing URL defaults to
    ``about:blank``; other columns are ignored. Each archive holds about ``archive_bytes`` of uncompressed records.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns(
        {
            "content": F.unhex(F.sha2("payload", 256)),
            "quick_hash": F.xxhash64("payload"),
        }
    )
    duplicates = materialize(
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content", "quick_hash")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    build_archives = partial(_build_archives, captured_at, archive_bytes, level)
    candidates, unmatched = (
        bloom_prefilter(rows, duplicates, F.col("quick_hash"), how)
        for how in ("left_semi", "left_anti")
    )
    joined = lookup_join(candidates, duplicates, ["content", "quick_hash"], "left")
    archives = map_rows(
        joined.unionByName(unmatched, allowMissingColumns=True),
        build_archives,
        "archive binary",
    )
    # Spark's text writer passes bytes through and commits files safely on any storage. It always appends a line
    # separator to each value, so use an empty skippable frame, which readers ignore.
    archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, compression="none", lineSep=warc_format.EMPTY_SKIPPABLE_FRAME.decode())
    for name in filesystem.child_names(pages.sparkSession, path):
        if name.endswith(".txt"):
            filesystem.rename(
                pages.sparkSession,
                f"{path}/{name}",
                f"{path}/{name.removesuffix('.txt')}{SUFFIX}",
            )


def page_index(records: DataFrame) -> DataFrame:
    """Build an index of each page's archive location and the size and digest of its full payload.

    A revisit takes its size and digest from the response it ``refers_to``, or nulls if that response is not in
    ``records``. A corrupt record fails the job, because the index would be incomplete.
    """
    corrupt_record_error = F.raise_error(
        F.format_string("%s at byte %d: %s", "archive", "offset", "error")
    )
    entries = materialize(
        records.select(
            F.col("headers")["warc-page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            F.when(F.col("error").isNull(), F.col("record_type"))
            .otherwise(corrupt_record_error)
            .alias("record_type"),
            F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias(
                "response_id"
            ),
            "archive",
            "offset",
            "frame_bytes",
        )
    )
    responses = entries.filter("record_type = 'response'")
    payloads = responses.selectExpr(
        "response_id", "page_id as refers_to", "payload_bytes", "payload_digest"
    )
    revisits = entries.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = lookup_join(revisits, payloads.distinct(), ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _open_stream(path: str):
    arrow_fs, fs_path = fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return arrow_fs.open_input_stream(fs_path, compression=None, buffer_size=2**20)


def _build_archives(
    captured_at: str, archive_bytes: int, level: int, pages: Iterator
) -> Iterator[tuple[bytes]]:
    records, size = [], 0
    for page in pages:
        records.append(_format_page_record(page, captured_at))
        size += len(records[-1])
        if size >= archive_bytes:
            yield (warc_format.format_archive(records, level),)
            records, size = [], 0
    if records:
        yield (warc_format.format_archive(records, level),)


def _format_page_record(page, captured_at: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{page.content.hex()}').urn}>"
        )

    is_revisit = page.first_id not in (None, page.page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page.page_id),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page.url or b"about:blank", _URI_PUNCTUATION),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{warc_format.digest(page.payload)}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page.first_id) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}\r\n\r\n"
    return warc_format.format_record(
        headers, http_header.encode() + (b"" if is_revisit else page.payload)
    )
