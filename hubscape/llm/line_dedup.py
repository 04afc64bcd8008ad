"""Corpus-wide removal of lines that duplicate an earlier line, exactly or within a small edit distance.

The algorithm is a deletion-neighbourhood join that uses only built-in Spark functions.

A *variant* of a line has ``max_edits`` edit positions, each with zero or one character deleted. Two lines are
within ``max_edits`` insertions, deletions and substitutions if and only if they share a variant, including its
edit positions. All lines with the same variant are therefore near duplicates, and an aggregation finds the
earliest one without enumerating pairs, however large the group is.

Generating all variants up front would produce more rows than the corpus has characters, so they are refined from
coarse to fine. A coarse variant omits a whole segment around each edit position and represents all variants with
edits in those segments. If it is unique to one line, so are all the variants it represents. Only shared variants
are refined, until each segment is a single position. No matches are missed, and the cost per line is roughly
linear in its length.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscape.llm.corpus import (
    KEY,
    MISSING_ID,
    WORD_PATTERN,
    to_keyed_rows,
    let,
    unpack_rows,
)
from hubscape.llm.execution import bloom_prefilter, materialize
from hubscape.operators.groups import evaluate_once, lookup_join
from hubscape.session import release_checkpoints

_LINE_KEY = (*KEY, "line_no")
_SEGMENTS_PER_STEP = 12


class _Segment(NamedTuple):
    """The range of possible positions for one edit in a variant."""

    start: Column  # first possible position, as an offset into the variant
    cut: Column  # 1 if a character is deleted at the edit position, else 0
    text: Column  # characters of the line not yet hashed into the key


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from ``text`` every line that is within ``max_edits`` of an earlier line in any document.

    Lines are split on line feeds and ordered by ``doc_id``, then by zero-based line number. An earlier line counts
    as a match even if it is also removed. Every row is returned with a ``removed`` column that lists, for each
    removed line, its ``line_no``, the ``first_doc_id`` and ``first_line_no`` of the earliest exact match (or else
    the earliest near match), and their edit ``distance``.

    Lines with no words are always kept, as are null and empty texts. There is no limit on line length. Null IDs
    sort last and rows with the same ID are ordered by a hash; identical rows count as one document and get the
    same result. Other columns pass through, except one named ``removed``.
    """
    return unpack_rows(
        _with_deduplicated_text(docs, max_edits),
        text=F.col("text"),
        removed=F.coalesce("removed", F.array()),
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Deduplicate like :func:`dedup_lines`, but add no column and drop documents that lose all their words."""
    cleaned = _with_deduplicated_text(docs, max_edits)
    return unpack_rows(
        cleaned.filter(F.col("removed").isNull() | F.col("text").rlike(WORD_PATTERN)),
        text=F.col("text"),
    )


def _with_deduplicated_text(docs: DataFrame, max_edits: int) -> DataFrame:
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    rows = to_keyed_rows(docs)
    removal = F.struct(
        "line_no",
        F.nullif(F.col("first.doc"), F.lit(MISSING_ID)).alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        "distance",
    )
    duplicates = _find_duplicate_lines(
        rows.select(*KEY, F.col("row.text").alias("text")), max_edits
    )
    removals = duplicates.groupBy(*KEY).agg(
        F.sort_array(F.collect_set(removal)).alias("removed")
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed.line_no")
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    cleaned = F.when(F.col("removed").isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )
    return evaluate_once(lookup_join(rows, removals, KEY, "left"), text=cleaned)


def _find_duplicate_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each duplicate line's key, the key of the earlier line it matches (``first``), and their ``distance``."""
    lines = texts.select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = materialize(
        lines.filter(F.col("line").rlike(WORD_PATTERN))
        .withColumn("chars", F.length("line"))
        .select(
            *_LINE_KEY,
            F.unhex(F.substring(F.sha2("line", 256), 1, 32)).alias("digest"),
            F.array(
                *(variant["key"] for variant in _coarsest_variants(max_edits))
            ).alias("keys"),
        )
    )
    by_digest = lines.groupBy("digest").agg(
        F.min(F.struct(*_LINE_KEY)).alias("first"), F.count("*").alias("copies")
    )
    flagged = lookup_join(lines, by_digest.filter("copies > 1"), ["digest"], "left")
    flagged = materialize(
        flagged.select(
            *_LINE_KEY,
            "keys",
            F.nullif(F.col("first"), F.struct(*_LINE_KEY)).alias("first"),
        )
    )
    release_checkpoints(lines)
    exact_duplicates = flagged.filter("first is not null").select(
        *_LINE_KEY, "first", F.lit(0).alias("distance")
    )
    if not max_edits:
        return exact_duplicates
    candidates = _find_candidate_lines(texts, flagged.filter("first is null"))
    matches = _find_earliest_matches(_find_shared_variants(candidates, max_edits))
    near_duplicates = materialize(_verify_matches(matches, candidates, max_edits))
    release_checkpoints(candidates)
    return exact_duplicates.unionByName(near_duplicates)


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the lines that share a coarsest variant with another line, with their text and the shared ``keys``."""
    keys = distinct_lines.select(
        *_LINE_KEY, F.explode(F.array_distinct("keys")).alias("key")
    ).filter("key is not null")
    shared_keys = keys.groupBy("key").count().filter("count > 1").select("key")
    candidates_by_doc = materialize(
        lookup_join(keys, shared_keys, ["key"], "left_semi")
        .groupBy(*_LINE_KEY)
        .agg(F.collect_set("key").alias("keys"))
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("line_no", "keys")).alias("wanted"))
    )

    def with_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda line: line.withField("line", lines[line["line_no"]])
        )

    candidate_docs = lookup_join(
        bloom_prefilter(texts, candidates_by_doc, F.col("tie")), candidates_by_doc, KEY
    )
    return materialize(
        candidate_docs.select(
            *KEY, F.inline(let(F.split("text", "\n"), with_text))
        ).distinct()
    )


def _coarsest_variants(max_edits: int) -> list[dict[str, Column]]:
    """Build the variants of ``line`` from ``max_edits + 1`` segments, so each key covers at least one segment."""
    variants = []
    for deletions in product((0, 1), repeat=max_edits):
        length = F.col("chars") - sum(deletions)
        width = F.ceil((length + 1) / (max_edits + 1)).cast("int")
        full_segments = [
            _Segment(
                F.lit(0),
                F.lit(deleted),
                _trim_ends(sum(deletions[:i]), sum(deletions[i + 1 :])),
            )
            for i, deleted in enumerate(deletions)
        ]
        for segment_indices in combinations_with_replacement(
            range(max_edits + 1), max_edits
        ):
            variant = _refine_variant(
                length,
                full_segments,
                [width * index for index in segment_indices],
                width,
            )
            in_bounds = width * max(segment_indices, default=0) <= length
            variants.append(
                {
                    **variant,
                    "key": F.when(in_bounds & (length >= 0), variant["key"]),
                    "length": length,
                }
            )
    return variants


def _trim_ends(head: int, tail: int) -> Column:
    """Drop the first ``head`` and last ``tail`` characters of ``line``.

    Spark scans the entire substring, so the call is skipped when there is nothing to trim.
    """
    return (
        F.substring("line", F.lit(head + 1), F.col("chars") - (head + tail))
        if head or tail
        else F.col("line")
    )


def _refine_variant(
    key: Column, segments: Sequence[_Segment], offsets: Sequence[Column], width: Column
) -> dict[str, Column]:
    """Narrow each segment to ``width`` positions from its offset, and hash the surrounding text into the key."""
    hash_inputs, columns = [], {}
    for i, ((start, deleted, text), offset) in enumerate(zip(segments, offsets)):
        prefix_start = F.lit(0)
        suffix = F.substr(text, offset + width + deleted)
        # When two edits share a segment, the text between them is hashed only once, with the later edit.
        if i > 0:
            prefix_start = F.when(
                start == segments[i - 1].start, offsets[i - 1] + width - 1
            ).otherwise(0)
        if i + 1 < len(segments):
            suffix = F.when(start != segments[i + 1].start, suffix)
        hash_inputs += [
            offset,
            F.substr(text, prefix_start + 1, offset - prefix_start),
            suffix,
        ]
        narrowed = _Segment(
            start + offset, deleted, F.substr(text, offset + 1, width - 1 + deleted)
        )
        columns |= {
            f"{field}_{i}": value for field, value in narrowed._asdict().items()
        }
    return {"key": F.xxhash64(key, *hash_inputs), "width": width, **columns}


def _find_shared_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the exact variants shared by multiple lines, with the ``head`` and ``tail`` lengths around the edits."""
    edit_indices = range(max_edits)
    segments = [
        _Segment(*(F.col(f"{field}_{i}") for field in _Segment._fields))
        for i in edit_indices
    ]
    coarsest = [
        F.struct(*(value.alias(name) for name, value in variant.items()))
        for variant in _coarsest_variants(max_edits)
    ]
    variants = candidates.withColumn("chars", F.length("line")).select(
        *_LINE_KEY, "keys", F.inline(F.array(*coarsest))
    )
    levels = [variants.filter(F.array_contains("keys", F.col("key")))]
    while not (coarse := levels[-1].filter("width > 1")).isEmpty():
        finer = coarse.withColumn(
            "width", F.ceil(F.col("width") / _SEGMENTS_PER_STEP).cast("int")
        )
        for i, (_, deleted, text) in enumerate(segments):
            finer = finer.withColumn(
                f"offset_{i}",
                F.explode(F.sequence(F.lit(0), F.length(text) - deleted, "width")),
            )
        columns = _refine_variant(
            F.col("key"),
            segments,
            [F.col(f"offset_{i}") for i in edit_indices],
            F.col("width"),
        )
        finer = finer.select(
            *_LINE_KEY,
            "length",
            *(value.alias(name) for name, value in columns.items()),
        )
        for earlier, later in pairwise(segments):
            finer = finer.filter(earlier.start <= later.start)
        line_id = F.xxhash64(*_LINE_KEY)
        shared_keys = (
            finer.groupBy("key")
            .agg((F.min(line_id) != F.max(line_id)).alias("shared"))
            .filter("shared")
        )
        levels.append(
            materialize(lookup_join(finer, shared_keys, ["key"], "left_semi"))
        )
    ends = ("start_0 as head", f"length - start_{max_edits - 1} as tail")
    return reduce(
        DataFrame.union,
        (
            level.filter("width = 1").selectExpr(*_LINE_KEY, "key", *ends)
            for level in levels
        ),
    )


def _find_earliest_matches(variants: DataFrame) -> DataFrame:
    earliest = variants.groupBy("key").agg(F.min(F.struct(*_LINE_KEY)).alias("first"))
    return (
        lookup_join(variants, earliest, ["key"])
        .filter(F.col("first") < F.struct(*_LINE_KEY))
        .groupBy(*_LINE_KEY)
        .agg(F.min(F.struct("first", "head", "tail")).alias("partner"))
        .select(*_LINE_KEY, "partner.*")
    )


def _verify_matches(
    matches: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Check each match's edit distance on the actual text, so a hash collision cannot remove a line."""
    first_lines = candidates.select(
        F.struct(*_LINE_KEY).alias("first"), F.col("line").alias("first_line")
    )
    pairs = matches.join(candidates, list(_LINE_KEY)).join(first_lines, "first")
    head, tail = F.col("head"), F.col("tail")

    def strip_common_ends(col_name: str) -> Column:
        return F.substr(col_name, head + 1, F.length(col_name) - head - tail)

    # A common prefix and suffix do not affect the edit distance, and stripping them keeps long lines cheap.
    ends_match = F.startswith("line", F.left("first_line", head)) & F.endswith(
        "line", F.right("first_line", tail)
    )
    distance = F.levenshtein(
        strip_common_ends("line"), strip_common_ends("first_line"), max_edits
    )
    return (
        pairs.filter(ends_match)
        .select(*_LINE_KEY, "first", distance.alias("distance"))
        .filter("distance >= 0")
    )
