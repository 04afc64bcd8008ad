"""Encoding and decoding for UTF-8 and Windows code page 949.

Spark supports UTF-8 natively but rejects CP949 unless a legacy config is enabled, and the JVM charset of that name
is a different code page. CP949 therefore uses Python's codec in an Arrow UDF.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

UTF8 = "utf-8"
CP949 = "cp949"
BYTE_ORDER_MARK = "\ufeff"


def try_decode(content: Column, encoding: str) -> Column:
    """Decode ``content`` to a string, or return null if any byte is invalid in ``encoding``."""
    if encoding == UTF8:
        return F.try_validate_utf8(content.cast("string"))

    def decode(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                _convert_or_none(bytes.decode, value, encoding)
                for value in values.to_pylist()
            ],
            pa.string(),
        )

    return F.arrow_udf(decode, StringType())(content)


def try_encode(text: Column, encoding: str) -> Column:
    """Encode ``text`` to bytes, or return null if ``encoding`` cannot represent one of its characters."""

    def encode(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                _convert_or_none(str.encode, value, encoding)
                for value in values.to_pylist()
            ],
            pa.binary(),
        )

    return F.arrow_udf(encode, BinaryType())(text)


def fits_encoding(encoding: str, *texts: Column | str) -> Column:
    """Check whether all ``texts`` can be encoded in ``encoding``, ignoring nulls."""
    return try_encode(F.concat_ws("", *texts), encoding).isNotNull()


def _convert_or_none(convert, value, encoding: str):
    try:
        return None if value is None else convert(value, encoding)
    except UnicodeError:
        return None
