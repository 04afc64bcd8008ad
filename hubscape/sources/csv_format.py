"""Read and write CSV exchange files in UTF-8 with a byte order mark or in CP949, using Spark's CSV data source.

Spark does not support CP949, but ISO-8859-1 passes any byte through unchanged, and no byte of a two-byte CP949
character is a comma, a quote or a line break. Spark therefore handles the CSV syntax on the raw bytes and only the
string fields are transcoded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.encodings import (
    BYTE_ORDER_MARK,
    CP949,
    UTF8,
    try_decode,
    try_encode,
)

_RAW_BYTES = "ISO-8859-1"
_SPARK_CHARSETS = {UTF8: "UTF-8", CP949: _RAW_BYTES}

# Spark reads a quoted empty string as null unless nullValue is overridden, so set it to a Unicode noncharacter.
_SENTINEL_CHAR = chr(0xFFFE)


def write_csv(df: DataFrame, path: str, encoding: str = UTF8) -> None:
    """Write RFC 4180 files to a new directory, each with a header.

    Text that cannot be represented in the encoding fails the write rather than being corrupted.
    """
    charset = _SPARK_CHARSETS[encoding]
    if encoding == UTF8:
        header = [BYTE_ORDER_MARK + df.columns[0], *df.columns[1:]]
    else:
        header = [name.encode(encoding).decode(_RAW_BYTES) for name in df.columns]
        df = _transcode(
            df, lambda text: F.decode(try_encode(text, encoding), _RAW_BYTES), encoding
        )
    df.toDF(*header).write.csv(
        path,
        header=True,
        encoding=charset,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    encoding: str = UTF8,
    header: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files, mapping fields to ``schema`` by position.

    Pass ``multiline=False`` when no field contains a line break, so Spark can split large files across tasks.
    """
    df = spark.read.csv(
        list(paths),
        schema=schema,
        header=header,
        encoding=_SPARK_CHARSETS[encoding],
        escape='"',
        multiLine=multiline,
        mode="FAILFAST",
        nullValue=_SENTINEL_CHAR,
    )
    if encoding == UTF8:
        return df
    return _transcode(
        df, lambda text: try_decode(F.encode(text, _RAW_BYTES), encoding), encoding
    )


def detect_encoding(spark: SparkSession, path: str, encodings: Sequence[str]) -> str:
    """Return the first of ``encodings`` that decodes every line of the files at ``path``."""
    lines = spark.read.text(path)
    for encoding in encodings:
        if lines.filter(
            try_decode(F.col("value").cast("binary"), encoding).isNull()
        ).isEmpty():
            return encoding
    raise ValueError(
        f"the files at {path} are in none of the encodings {list(encodings)}"
    )


def _transcode(df: DataFrame, convert, encoding: str) -> DataFrame:
    def convert_or_raise(name: str) -> Column:
        text = F.col(f"`{name}`")
        error = F.raise_error(
            f"column {name} holds text that is not valid in {encoding}"
        )
        return F.when(text.isNotNull(), F.coalesce(convert(text), error))

    return df.withColumns(
        {
            name: convert_or_raise(name)
            for name, data_type in df.dtypes
            if data_type == "string"
        }
    )
