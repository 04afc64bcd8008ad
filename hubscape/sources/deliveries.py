"""Ingest delivered CSV files as raw bytes, detect each file's encoding and parse its header and records.

Spark's CSV reader applies one encoding and one column order to all files and fails on some malformed input.
Delivered files vary in format, so they are parsed here with Spark's string functions.

There are two input modes. Whole files may have line breaks inside quoted fields, so one task splits each into records.
Files with one record per line are read as *lines* instead, and may be of any size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.encodings import BYTE_ORDER_MARK, CP949, UTF8, try_decode
from hubscape.functions.text import empty_to_null, trim_white_space
from hubscape.operators.groups import (
    Transform,
    evaluate_once,
    lookup_join,
    other_columns,
    repartition_by_keys,
    with_group_totals,
)
from hubscape.operators.numbering import with_running_offset
from hubscape.session import checkpoint, checkpoint_as_table
from hubscape.sources import filesystem
from hubscape.sources.tables import SCHEMAS, table_path


@dataclass(frozen=True)
class FeedSpec:
    """File format of a feed: the encodings to try, in order, and the required columns.

    A headerless feed lists its column names in ``positions``.
    """

    encodings: Sequence[str] = (UTF8,)
    required: Sequence[str] = ()
    positions: Sequence[str] = ()


# Header names match the suppliers' source files.
FEEDS = {
    "orders": FeedSpec(
        positions=(
            "order_date",
            "order_hour",
            "category",
            "province",
            "district",
            "order_count",
        )
    ),
    "weather": FeedSpec((CP949,), ("일시", "기온(°C)", "강수량(mm)", "적설(cm)")),
    "visibility": FeedSpec((UTF8, CP949), ("일시", "시정(10m)")),
    "stores": FeedSpec((UTF8, CP949), ("가게명", "주소")),
    "apartments": FeedSpec((CP949, UTF8), ("주소", "세대수")),
    "footfall": FeedSpec((UTF8,), ("CTY_NM", "ETL_YMD")),
}

_CHUNK_RECORDS = 5000
_RAW_BYTES = "ISO-8859-1"
_FILE_STATUS_EXPRS = (
    "array_except(required, header) as missing",
    "if(encoding is null, 'undecodable', if(size(missing) > 0, 'missing_columns', 'ok')) as status",
)

# RFC 4180 as Java regexes. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED}?)?+{_PLAIN}"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_WELL_QUOTED = rf'\A(?:,(?:{_QUOTED}|(?!")[^,]*+))++\z'


def list_deliveries(
    spark: SparkSession, path: str, feed: str, folder: str = "primary"
) -> DataFrame:
    """List the CSV files under ``path`` with their ``location`` and modification time, ``received_at``.

    File ids are assigned in order of modification time. ``file_year`` is the first year in the file name.
    """
    listing = spark.read.load(path, format="binaryFile").selectExpr(
        "_metadata.file_path as location",
        "struct(modificationTime as time, path) as arrival",
    )
    return with_running_offset(listing, "arrival", F.lit(1), "file_id").select(
        "file_id",
        F.lit(feed).alias("feed"),
        F.lit(folder).alias("folder"),
        F.substring_index("arrival.path", "/", -1).alias("file_name"),
        F.regexp_substr("file_name", F.lit(r"20\d\d")).cast("int").alias("file_year"),
        F.col("arrival.time").cast("timestamp_ntz").alias("received_at"),
        "location",
    )


def read_deliveries(
    spark: SparkSession, path: str, feed: str, folder: str = "primary"
) -> DataFrame:
    """Read whole CSV files, up to 2 GB each, as rows of the ``csv_files`` table."""
    contents = spark.read.load(path, format="binaryFile").selectExpr(
        "_metadata.file_path as location", "content as file_bytes"
    )
    return (
        list_deliveries(spark, path, feed, folder)
        .join(contents, "location")
        .drop("location", "received_at")
    )


def read_lines(
    spark: SparkSession, path: str, feed: str, folder: str = "primary"
) -> DataFrame:
    """Read every ``line`` of the CSV files as raw bytes. Large files are split across tasks.

    ``record_index`` starts at 0 and increases monotonically within each file, but is not consecutive.
    """
    split_key = ["location", "split_start"]
    lines = checkpoint_as_table(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path as location",
            "_metadata.file_block_start as split_start",
            "monotonically_increasing_id() as number",
            "binary(value) as line",
        )
    )
    # Indexes cannot overlap: an input split has no more lines than bytes, apart from the file's first line.
    indexed_lines = with_group_totals(
        lines, split_key, first=F.min("number")
    ).selectExpr(
        "location",
        "split_start + least(split_start, 1) + number - first as record_index",
        "line",
    )
    files = list_deliveries(spark, path, feed, folder).drop("received_at")
    return lookup_join(indexed_lines, files, ["location"]).drop("location")


def split_lines(files: DataFrame) -> DataFrame:
    """Like :func:`read_lines`, for files stored in a table. Lines of large files are repartitioned across tasks."""
    lines = evaluate_once(
        files, records=F.split(F.decode("file_bytes", _RAW_BYTES), "\n")
    ).drop("file_bytes")
    return (
        _repartition_records(lines)
        .withColumn("line", F.encode("record", _RAW_BYTES))
        .drop("record")
    )


def read_feed_lines(
    spark: SparkSession, data_dir: str, feed: str, table: str
) -> DataFrame:
    """Read a feed's lines from ``table`` if it exists in ``data_dir``, otherwise from the ``feed`` directory."""
    if not filesystem.exists(spark, table_path(data_dir, table)):
        return read_lines(spark, f"{data_dir}/{feed}", feed)
    files = spark.read.schema(SCHEMAS["csv_files"]).parquet(table_path(data_dir, table))
    return split_lines(
        files.withColumns({"feed": F.lit(feed), "folder": F.lit("primary")})
    )


def parse_feed_records(
    raw_df: DataFrame, feed: str, parse: Transform, columns: Sequence[str]
) -> DataFrame:
    """Parse a feed's whole files or lines into records and rejected files, checkpointed to avoid reparsing.

    ``parse`` adds values and errors to rows in the :func:`split_records` format; ``columns`` are the SQL expressions to select.
    """
    if "line" not in raw_df.columns:
        records = split_records(decode_files(raw_df, feed))
    elif FEEDS[feed].positions and len(FEEDS[feed].encodings) == 1:
        return _parse_fixed_schema_records(raw_df, feed, parse).selectExpr(*columns)
    else:
        records = _lines_to_records(raw_df, feed)
    return checkpoint(
        parse(records.filter("record is not null or status != 'ok'")).selectExpr(
            *columns
        )
    )


def decode_files(files: DataFrame, feed: str | None = None) -> DataFrame:
    """Replace ``file_bytes`` with ``encoding``, ``header``, ``missing``, ``status`` and the data ``records``.

    ``status`` is ``ok``, ``undecodable`` or ``missing_columns``. If ``feed`` is given, only its files are read.
    """
    feed_specs = FEEDS if feed is None else {feed: FEEDS[feed]}
    if feed is not None:
        files = files.filter(F.col("feed") == feed)
    rules = {
        name: _feed_rule(feed_specs, name)
        for name in ("encodings", "required", "positions")
    }
    decoded = _decode(
        files.withColumns(rules),
        sorted({name for spec in feed_specs.values() for name in spec.encodings}),
    )
    lines = evaluate_once(
        decoded, lines=F.array_remove(F.regexp_extract_all("text", F.lit(_RECORD)), "")
    )
    header_names = F.transform(
        _fields(F.expr("coalesce(get(lines, 0), '')")), trim_white_space
    )
    header = F.when(F.size("positions") > 0, F.col("positions")).otherwise(header_names)
    return evaluate_once(
        lines, header=F.when(F.isnotnull("encoding"), header)
    ).selectExpr(
        *other_columns(files, ["file_bytes"]),
        "encoding",
        "header",
        *_FILE_STATUS_EXPRS,
        "if(size(positions) > 0, lines, slice(lines, 2, size(lines))) as records",
    )


def split_records(decoded_files: DataFrame) -> DataFrame:
    """Explode valid files into one row per record. Empty and rejected files yield one row with a null record.

    ``fault`` is the status of a rejected file, ``malformed_record``, or null for a valid record. Records are
    repartitioned in chunks so that a very large file does not cause a straggler task.
    """
    return _with_record_error(
        _repartition_records(
            decoded_files.withColumn(
                "records", F.expr("if(status = 'ok', records, null)")
            )
        )
    )


def _repartition_records(files: DataFrame) -> DataFrame:
    offsets_expr = f"sequence(0, greatest(size(records) - 1, 0), {_CHUNK_RECORDS})"
    chunks_expr = f"transform({offsets_expr}, start -> slice(records, start + 1, {_CHUNK_RECORDS}))"
    metadata_columns = other_columns(files, ["records"])
    return (
        repartition_by_keys(
            files.selectExpr(
                *metadata_columns, f"posexplode_outer({chunks_expr}) as (number, chunk)"
            ),
            ["file_id", "number"],
        )
        .selectExpr("*", "posexplode_outer(chunk) as (in_chunk, record)")
        .selectExpr(
            *metadata_columns,
            f"number * {_CHUNK_RECORDS} + in_chunk as record_index",
            "record",
        )
    )


def _lines_to_records(lines: DataFrame, feed_name: str) -> DataFrame:
    """Decode lines independently, validate each file across all its lines, and join the file status back to them."""
    spec = FEEDS[feed_name]
    decoded = _decode_lines(lines, feed_name)
    decodable = F.array(
        *(F.bool_and(F.col("texts")[i].isNotNull()) for i in range(len(spec.encodings)))
    )
    header_names = F.transform(
        _fields(F.expr("coalesce(get(first_texts, choice), '')")), trim_white_space
    )
    non_empty_index = F.expr("if(array_max(texts) != '', record_index, null)")
    metadata_columns = other_columns(lines, ["record_index", "line"])
    files = checkpoint_as_table(
        decoded.groupBy(*metadata_columns)
        .agg(
            (F.array_position(decodable, True) - 1).cast("int").alias("choice"),
            F.min_by("texts", non_empty_index).alias("first_texts"),
            (F.lit(-1) if spec.positions else F.min(non_empty_index)).alias(
                "header_index"
            ),
        )
        .withColumn("encoding", F.get(F.lit(list(spec.encodings)), F.col("choice")))
        .withColumn(
            "header",
            F.when(
                F.col("choice") >= 0,
                F.lit(list(spec.positions)) if spec.positions else header_names,
            ),
        )
        .withColumn("required", _feed_rule({feed_name: spec}, "required"))
        .selectExpr(
            *metadata_columns,
            "choice",
            "header_index",
            "encoding",
            "header",
            *_FILE_STATUS_EXPRS,
        )
    )
    records = (
        lookup_join(
            decoded.select("file_id", "record_index", "texts"),
            files.filter("status = 'ok'"),
            ["file_id"],
        )
        .withColumn("record", F.get("texts", F.col("choice")))
        .filter("record != '' and record_index > header_index")
        .withColumn("record_index", F.expr("record_index - header_index - 1"))
        .drop("texts")
    )
    return _with_record_error(
        records.unionByName(files.filter("status != 'ok'"), allowMissingColumns=True)
    )


def _parse_fixed_schema_records(
    lines: DataFrame, feed_name: str, parse: Transform
) -> DataFrame:
    """Parse a headerless, single-encoding feed in one pass, like :func:`_lines_to_records` followed by ``parse``.

    These lines can be parsed before their file is validated, so file statuses are derived from the checkpointed results.
    """
    spec = FEEDS[feed_name]
    metadata_columns = other_columns(lines, ["file_id", "record_index", "line"])
    format_columns = {
        "encoding": F.lit(spec.encodings[0]),
        "header": F.lit(list(spec.positions)),
    }
    valid_file_columns = {
        **format_columns,
        "missing": F.array().cast("array<string>"),
        "status": F.lit("ok"),
    }
    assumed_valid = _decode_lines(lines, feed_name).withColumns(
        {**valid_file_columns, "record": F.col("texts")[0]}
    )
    parsed = checkpoint(
        parse(_with_record_error(assumed_valid))
        .withColumns(
            {"decodable": F.isnotnull("record"), "filled": F.col("record") != ""}
        )
        .withColumn("record", F.when(F.isnotnull("fault"), F.col("record")))
        .drop(*valid_file_columns, "line", "texts", "fields")
    )
    # Only rejected files and files with duplicate ids affect the parsed lines. Spark can broadcast this small subset
    # and avoid shuffling the lines even when the full file list is too large to broadcast.
    flagged_files = checkpoint_as_table(
        parsed.groupBy("file_id", *metadata_columns)
        .agg(
            *(
                F.when(F.bool_and("decodable"), value).alias(column)
                for column, value in format_columns.items()
            )
        )
        .withColumn("required", _feed_rule({feed_name: spec}, "required"))
        .selectExpr("file_id", *metadata_columns, *format_columns, *_FILE_STATUS_EXPRS)
        .withColumn("shares_id", F.expr("count(*) over (partition by file_id) > 1"))
        .filter("status != 'ok' or shares_id")
    )
    file_statuses = flagged_files.select(
        "file_id", F.struct(*metadata_columns, "status").alias("verdict")
    )
    records = (
        lookup_join(
            parsed.filter("filled and file_id is not null"),
            file_statuses,
            ["file_id"],
            "left",
        )
        .filter("verdict is null or verdict.status = 'ok'")
        .withColumns(
            {
                column: F.expr(f"if(verdict is null, {column}, verdict.{column})")
                for column in metadata_columns
            }
        )
        .withColumns(valid_file_columns)
    )
    rejected_files = flagged_files.filter("status != 'ok'").withColumn(
        "fault", F.col("status")
    )
    return records.unionByName(rejected_files, allowMissingColumns=True)


def _decode_lines(lines: DataFrame, feed_name: str) -> DataFrame:
    """Return the feed's lines with ``texts``: one decoded string per candidate encoding, null where decoding fails."""
    line = F.col("line")
    stripped_line = F.when(
        line.endswith(F.lit(b"\r")), F.substr(line, F.lit(1), F.length(line) - 1)
    ).otherwise(line)

    def strip_bom(text: Column) -> Column:
        return F.when(
            F.col("record_index") == 0,
            F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", ""),
        ).otherwise(text)

    texts = F.array(
        *(
            strip_bom(try_decode(stripped_line, encoding))
            for encoding in FEEDS[feed_name].encodings
        )
    )
    return evaluate_once(lines.filter(F.col("feed") == feed_name), texts=texts)


def _with_record_error(records: DataFrame) -> DataFrame:
    records = evaluate_once(records, fields=_fields(F.col("record")))
    is_malformed = F.isnotnull("record") & ~_matches_header(
        F.col("record"), F.col("fields")
    )
    error = F.when(F.col("status") != "ok", F.col("status")).when(
        is_malformed, "malformed_record"
    )
    return records.withColumn("fault", error)


def field(name: str) -> Column:
    """Look up a record's field by header name; null if it is empty or the file has no such column."""
    return empty_to_null(
        F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    )


def _feed_rule(feed_specs: Mapping[str, FeedSpec], attribute: str) -> Column:
    """Return ``attribute`` of each row's feed spec as an array column; unknown feeds use the default."""

    def to_sql_array(feed: FeedSpec) -> str:
        return f"array({', '.join(map(repr, getattr(feed, attribute)))})"

    when_clauses = " ".join(
        f"when '{feed_name}' then {to_sql_array(spec)}"
        for feed_name, spec in feed_specs.items()
    )
    return F.expr(
        f"cast(case feed {when_clauses} else {to_sql_array(FeedSpec())} end as array<string>)"
    )


def _decode(files: DataFrame, encodings: list[str]) -> DataFrame:
    """Add ``encoding``, the first of the row's ``encodings`` that decodes the whole file, and the decoded ``text``."""
    candidates = [
        F.when(F.array_contains("encodings", name), F.col("file_bytes"))
        for name in encodings
    ]
    texts = F.map_from_arrays(
        F.lit(encodings), F.array(*map(try_decode, candidates, encodings))
    )
    return (
        evaluate_once(files, texts=texts)
        .withColumn(
            "encoding",
            F.expr("get(filter(encodings, name -> texts[name] is not null), 0)"),
        )
        .withColumn(
            "text",
            F.regexp_replace(F.expr("texts[encoding]"), rf"\A{BYTE_ORDER_MARK}", ""),
        )
    )


def _matches_header(record: Column, fields: Column) -> Column:
    has_valid_quoting = ~record.contains('"') | F.concat(F.lit(","), record).rlike(
        _WELL_QUOTED
    )
    return (F.size(fields) == F.size("header")) & has_valid_quoting


def _fields(record: Column) -> Column:
    def unquote(text: Column) -> Column:
        unescaped = F.replace(
            F.substr(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(text.startswith('"'), unescaped).otherwise(text)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})")),
        unquote,
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(F.split(record, ","))
