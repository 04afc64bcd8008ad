"""Unicode-aware trimming and address normalization for geocoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A full address has the format "province district dong road lot", followed by floor and directions.
ADDRESS_WORDS = 5

# Korean for "other area": the fallback when an address is too short to include a district or dong.
UNKNOWN_PLACE = "기타지역"


def trim_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's default ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def address_prefix_by_space(address: Column | str) -> Column:
    """Return the first five tokens delimited by single spaces, counting empty tokens and without trimming."""
    return F.substring_index(address, " ", ADDRESS_WORDS)


def address_prefix_by_word(address: Column | str) -> Column:
    """Split on any whitespace and join the first five words with single spaces."""
    return F.array_join(F.slice(_split_words(address), 1, ADDRESS_WORDS), " ")


def extract_district(address: Column | str) -> Column:
    """Extract the district, the second word of an address."""
    return _extract_address_part(address, 2)


def extract_dong(address: Column | str) -> Column:
    """Extract the dong (neighbourhood), the third word of an address."""
    return _extract_address_part(address, 3)


def _extract_address_part(address: Column | str, position: int) -> Column:
    return F.coalesce(F.get(_split_words(address), position - 1), F.lit(UNKNOWN_PLACE))


def _split_words(text: Column | str) -> Column:
    # With the (?U) flag, Java's whitespace class matches exactly the characters in WHITE_SPACE.
    return F.regexp_extract_all(text, F.lit(r"(?U)\S++"), 0)
