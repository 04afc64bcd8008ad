"""Interpretable quality filtering: two fixed rules, then a decision list learned from labelled documents."""

import logging
import string
from collections.abc import Sequence
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscape.llm.corpus import unpack_rows
from hubscape.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from hubscape.llm.execution import apply_text_udf, create_dataframe
from hubscape.llm.sampling import hash_sample
from hubscape.operators.groups import evaluate_once
from hubscape.sources.outputs import Output

log = logging.getLogger(__name__)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SEGMENT_WORDS = 100
SYMBOLS = "#*$%&|<>"

_CONDITION_TYPE = (
    "rule_no int, condition_no int, statistic string, above boolean, threshold double"
)


class TextCounts(NamedTuple):
    """Word, line and character counts for one text."""

    n_words: int = 0
    word_chars: int = 0  # code points in words
    n_symbols: int = 0
    n_dup_lines: int = 0  # non-blank lines that duplicate an earlier line
    n_repeat_words: int = 0  # words in repeated n-grams, including the first occurrence
    n_lines: int = 0  # non-blank lines
    n_distinct_words: int = (
        0  # summed per segment, since longer texts naturally repeat more words
    )
    n_top_word: int = 0  # occurrences of the most frequent word
    n_capitals: int = 0
    n_digits: int = 0
    n_punctuation: int = 0


# Statistics available to rules in addition to the word count, as (numerator, denominator) pairs.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents similar to those whose ``quality`` in ``labels`` is 0.

    Rules are fitted on at most ``max_examples`` labelled documents, sampled by id hash. Null labels, labels with a
    null id and conflicting labels are excluded. Returns no rules unless both classes are present.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") == 0).alias("poor")
    ).dropna()
    doc_labels = binary_labels.groupBy("doc_id").agg(
        F.bool_and("poor").alias("poor"), F.bool_or("poor").alias("ever_poor")
    )
    consistent_labels = doc_labels.filter("poor = ever_poor")
    sample = hash_sample(
        consistent_labels, "doc_id", max_examples, consistent_labels.count()
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    statistics = _statistic_columns()
    examples = (
        _with_counts(labelled, F.col("text"))
        .select(
            "doc_id", "poor", *(value.alias(name) for name, value in statistics.items())
        )
        .distinct()
        .orderBy(F.xxhash64("doc_id"), *statistics)
        .limit(max_examples)
        .toArrow()
    )
    rules = learn_rules(
        {name: examples[name].to_numpy() for name in statistics},
        examples["poor"].to_numpy(),
    )
    log.info(
        "quality rules from %d labelled documents: %s",
        len(examples),
        "; ".join(map(str, rules)) or "none",
    )
    return rules


def save_quality_rules(rules: Sequence[Rule], output: Output) -> None:
    """Overwrite the table at ``output`` with one row per rule condition."""
    rows = [
        (rule_no, condition_no, *condition)
        for rule_no, rule in enumerate(rules)
        for condition_no, condition in enumerate(rule.conditions)
    ]
    output.write_table(create_dataframe(output.spark, rows, _CONDITION_TYPE))


def load_quality_rules(output: Output) -> list[Rule]:
    """Load the rules stored at ``output``, in evaluation order."""
    by_rule = groupby(sorted(output.read_table().collect()), lambda row: row.rule_no)
    return [
        Rule(tuple(Condition(row.statistic, row.above, row.threshold) for row in rows))
        for _, rows in by_rule
    ]


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return every row with its :class:`TextCounts`, ``base_failed``, first rejecting ``rule`` and ``kept`` flag.

    The fixed rules reject texts with fewer than 20 words or more than 30% of their words in repeated 8-grams. A
    document is kept if it passes both fixed rules and all ``rules``. Counts cover the full text and are computed in
    one pass without a shuffle; null or empty texts get zero counts and fail. Each row is evaluated independently,
    regardless of its id. Other columns pass through unless a result column has the same name.
    """
    flagged = _with_quality_flags(docs, rules)
    count_cols = {name: F.col("counts")[name] for name in TextCounts._fields}
    return unpack_rows(
        flagged,
        **count_cols,
        **{name: F.col(name) for name in ("base_failed", "rule", "kept")},
    )


def drop_poor_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with only their original columns."""
    return unpack_rows(_with_quality_flags(docs, rules).filter("kept"))


def count_text(text: bytes) -> TextCounts:
    """Compute the :class:`TextCounts` of a UTF-8 encoded text."""
    words = text.split()
    if not words:
        return TextCounts()
    lines = [line for line in text.split(b"\n") if line.strip()]
    vocabulary = {}
    word_ids = np.fromiter(
        map(vocabulary.setdefault, words, count()), np.int64, len(words)
    )

    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    return TextCounts(
        n_words=len(words),
        word_chars=len(text.decode(errors="replace")) - count_chars(string.whitespace),
        n_symbols=count_chars(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_windows(word_ids),
        n_lines=len(lines),
        n_distinct_words=sum(
            len(set(words[start : start + SEGMENT_WORDS]))
            for start in range(0, len(words), SEGMENT_WORDS)
        ),
        n_top_word=int(np.bincount(word_ids).max()),
        n_capitals=count_chars(string.ascii_uppercase),
        n_digits=count_chars(string.digits),
        n_punctuation=count_chars(string.punctuation),
    )


def _count_words_in_repeated_windows(word_ids: np.ndarray) -> int:
    """Count the words covered by repeated windows, using prefix doubling to assign collision-free window ids."""
    if len(word_ids) <= REPEAT_WINDOW:
        return 0
    window_ids, width = word_ids, 1
    while width < REPEAT_WINDOW:
        shift = min(width, REPEAT_WINDOW - width)
        _, window_ids = np.unique(
            window_ids[:-shift] * len(word_ids) + window_ids[shift:],
            return_inverse=True,
        )
        width += shift
    starts = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    return int(np.minimum(np.diff(starts, append=len(word_ids)), REPEAT_WINDOW).sum())


def _with_counts(df: DataFrame, text: Column) -> DataFrame:
    counts_schema = ", ".join(f"{name} bigint" for name in TextCounts._fields)
    return evaluate_once(df, counts=apply_text_udf(text, count_text, counts_schema))


def _statistic_columns() -> dict[str, Column]:
    counts = F.col("counts")
    ratios = {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _with_quality_flags(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    return (
        _with_counts(docs.select(F.struct("*").alias("row")), F.col("row.text"))
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        )
        .withColumn("rule", first_matching_rule(rules, _statistic_columns()))
        .withColumn("kept", F.expr("not base_failed and rule is null"))
    )
