"""Substring joins between texts and phrases, implemented as equi-joins to avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscape.operators.groups import broadcast_if_small, lookup_join
from hubscape.session import checkpoint

_ANCHOR_LENGTH = 3
_PREFIX_LENGTH = 32


def join_on_substring(
    df: DataFrame,
    key_column: str,
    text_column: str,
    phrases: DataFrame,
    phrase_column: str,
) -> DataFrame:
    """Join each row, unique by ``key_column``, to every distinct non-empty phrase contained in its ``text_column``.

    Each text position is joined on the phrases' first few characters (the anchor) to get the candidate substring
    lengths. Those substrings are then joined to the phrase prefixes, so phrases that share an anchor add no
    extra cost. Candidate matches are verified against the full phrase and the full text.
    """
    phrases = (
        phrases.filter(F.length(phrase_column) > 0).select(phrase_column).distinct()
    )
    phrases = checkpoint(
        phrases.withColumn("head", F.substring(phrase_column, 1, _PREFIX_LENGTH))
    )
    prefix_lengths = F.collect_set(F.length("head")).alias("lengths")
    anchors = checkpoint(
        phrases.groupBy(F.substring("head", 1, _ANCHOR_LENGTH).alias("anchor")).agg(
            prefix_lengths
        )
    )
    lengths = phrases.agg(prefix_lengths).first()[0] or [1]
    anchor_columns = [
        F.substring("ahead", 1, size)
        for size in {min(length, _ANCHOR_LENGTH) for length in lengths}
    ]
    # A regex lookahead extracts the substring starting at every position in a single pass over the text.
    lookahead = F.regexp_extract_all(
        text_column, F.lit(f"(?s)(?=(.{{1,{max(lengths)}}}+)).")
    )
    positions = df.select(key_column, F.explode(lookahead).alias("ahead")).withColumn(
        "anchor", F.explode(F.array(*anchor_columns))
    )
    substrings = (
        lookup_join(positions, broadcast_if_small(anchors), ["anchor"])
        .withColumn("length", F.explode("lengths"))
        .select(key_column, F.left("ahead", "length").alias("head"))
    )
    candidates = (
        lookup_join(substrings, broadcast_if_small(phrases), ["head"])
        .select(key_column, phrase_column)
        .distinct()
    )
    return (
        candidates.join(df, key_column)
        .filter(F.contains(text_column, phrase_column))
        .select(phrase_column, *df.columns)
    )
