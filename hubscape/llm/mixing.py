"""Weighted mixing of data sources, in blocks of a fixed number of words.

Each source's documents are shuffled, concatenated and split into blocks. Every output shard samples how many of
its slots to assign to each source. The n-th slot of a source is mapped to a block index by a pseudorandom
permutation that changes every epoch, and slots are joined to blocks on that index. The result depends only on the
seed and the data, so reruns and task retries are deterministic. Text is not shuffled until an output needs it.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscape.functions.hashing import mix64
from hubscape.llm.corpus import (
    WHITESPACE_PATTERN,
    KEY,
    WORD_PATTERN,
    to_keyed_rows,
    let,
    to_distinct_keyed_rows,
    unpack_rows,
    word_count,
)
from hubscape.llm.execution import create_broadcast_dataframe, materialize, with_offsets
from hubscape.session import release_checkpoints

# Weights by source, or a function that computes them from the source names (sorted by code point, null last).
Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)

MAX_SOURCES = 100_000

_SLOT_COLUMNS = ("shard", "slot", "source_no", "epoch", "block", "length")
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Mix:
    """A mixing plan. ``spans`` maps each slot of each shard to the document word ranges that fill it."""

    docs: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` per input row."""
        sampled_counts = self.spans.groupBy("source_no", "offset", "size").agg(
            F.sum("words").alias("taken")
        )
        return self.placed.join(
            sampled_counts, ["source_no", "offset", "size"], "left"
        ).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with ``text`` reduced to the sampled words."""
        epoch_spans = self.spans.groupBy(*KEY, "offset", "size", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias(
                "spans"
            ),
            F.sum("words").alias("taken"),
        )
        excerpt = let(
            _split_words(),
            lambda words: F.array_join(
                F.transform("spans", lambda span: _extract_span(words, span)), ""
            ),
        )
        text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(
            excerpt
        )
        return unpack_rows(
            to_distinct_keyed_rows(self.docs).join(epoch_spans, list(KEY)), text=text
        )

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with its ``source``, ``epoch``, ``doc_ids`` and ``text``."""
        slot_cols = ("shard", "slot", "source", "epoch")
        spans_agg = F.collect_list(
            F.struct(*slot_cols, "offset", "doc_id", "first_word", "words")
        ).alias("spans")

        def with_text(words: Column) -> Column:
            return F.transform(
                "spans", lambda span: span.withField("text", _extract_span(words, span))
            )

        return (
            to_distinct_keyed_rows(self.docs)
            .join(self.spans.groupBy(*KEY).agg(spans_agg), list(KEY))
            .select(F.inline(let(_split_words(), with_text)))
            .groupBy(*slot_cols)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("offset", "doc_id", "text"))
                ).alias("pieces")
            )
            .select(
                *slot_cols,
                F.col("pieces.doc_id").alias("doc_ids"),
                F.array_join("pieces.text", "\n").alias("text"),
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``fraction`` times the corpus word count, sampling each ``source`` in proportion to its weight.

    No source, and therefore no word, is used more than ``max_epochs`` times; any shortfall is redistributed to the
    other sources by weight. Each source meets its target to the nearest word: only its last block and its last
    draw can be partial.

    A null source is treated as a separate source, and sources without a weight are not sampled. Null and empty
    texts have size 0 and are never sampled; long texts span several blocks. Rows with null or duplicate ids are
    included. Other columns are ignored. Raises ``ValueError`` for more than :data:`MAX_SOURCES` sources.
    """
    if min(block_words, shard_blocks, max_epochs) < 1 or fraction < 0:
        raise ValueError(
            "block_words, shard_blocks and max_epochs must be positive, and share not negative"
        )
    spark = docs.sparkSession
    doc_sizes = materialize(
        to_keyed_rows(docs).select(
            *KEY,
            F.col("row.doc_id").alias("doc_id"),
            F.col("row.source").cast("string").alias("source"),
            word_count(F.col("row.text")).alias("size"),
            F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("shuffle"),
        )
    )
    totals = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources")
    names = sorted(totals, key=lambda name: (name is None, name))
    weights = weights(names) if callable(weights) else weights
    source_sizes = [totals[name] for name in names]
    targets = allocate_capped_targets(
        source_sizes, [weights.get(name, 0) for name in names], fraction, max_epochs
    )
    sources = create_broadcast_dataframe(
        spark,
        list(zip(names, range(len(names)), source_sizes, map(float, targets))),
        "name string, source_no bigint, source_size bigint, target double",
    )
    indexed_docs = doc_sizes.join(sources, F.expr("source <=> name")).drop("name")
    doc_offsets = materialize(
        with_offsets(
            indexed_docs, "source_no", F.col("shuffle"), KEY, F.col("size"), "offset"
        )
    )
    release_checkpoints(doc_sizes)

    quotas = np.array([round(target) for target in targets], np.int64)
    schedule = _Schedule(
        np.array(source_sizes, np.int64), quotas, block_words, shard_blocks, seed
    )
    slots = spark.range(schedule.shards).mapInArrow(
        partial(_slot_batches, schedule),
        ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS),
    )
    spanned_blocks = F.expr(
        f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words})) as block"
    )
    block_start = F.col("block") * block_words - F.col("offset")
    spans = (
        doc_offsets.filter("size > 0")
        .select("*", spanned_blocks)
        # Force a sort-merge join: Spark estimates the size of slots from the shard count and would broadcast it.
        .join(slots.hint("merge"), ["source_no", "block"])
        .withColumn("first_word", F.greatest(block_start, F.lit(0)))
        .withColumn(
            "words",
            F.least(block_start + F.col("length"), "size") - F.col("first_word"),
        )
        .filter("words > 0")
    )
    return Mix(docs, doc_offsets, spans)


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], fraction: float, max_epochs: int
) -> list[Fraction]:
    """Allocate word targets by weight, capping the most constrained sources first and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    source_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    words_left = Fraction(fraction) * sum(sizes)
    weight_left = sum(source_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(
        source_weights, key=lambda source: sizes[source] / source_weights[source]
    ):
        targets[source] = min(
            words_left * source_weights[source] / weight_left,
            Fraction(max_epochs * sizes[source]),
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - source_weights[source]
    return targets


def permute_indices(
    indices: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(count)`` selected by its key, without materializing it.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    permuted = indices.astype(np.uint64)
    counts = counts.astype(np.uint64)
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + round_no) ^ right) & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= counts[pending]]
    return permuted.astype(np.int64)


class _Schedule:
    """Assignment of blocks to slots. Each shard can be computed independently."""

    def __init__(
        self,
        sizes: np.ndarray,
        quotas: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self.sizes, self.quotas = sizes, quotas
        self.block_words = block_words
        self.shard_blocks = shard_blocks
        self.seed = seed
        self.blocks = -(-sizes // block_words)
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self.draws = epochs * self.blocks - (-remainder // block_words)
        self.shards = int(-(-self.draws.sum() // shard_blocks))
        self.keys = np.random.default_rng(seed).integers(
            0, 2**64, len(sizes), np.uint64
        )

    def slots(self, shard: int) -> tuple[np.ndarray, ...]:
        """Return the :data:`_SLOT_COLUMNS` arrays for one shard."""
        prior_draws, counts = self._counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        draw_index = (
            prior_draws[source]
            + np.arange(len(source))
            - (np.cumsum(counts) - counts)[source]
        )
        epoch, position = np.divmod(draw_index, self.blocks[source])
        # Keep a source's partial block last in each epoch, so the word count before any draw is known.
        full_blocks = self.sizes[source] // self.block_words
        block = position.copy()
        is_full = position < full_blocks
        keys = mix64(self.keys[source] + epoch.astype(np.uint64))
        block[is_full] = permute_indices(
            position[is_full], full_blocks[is_full], keys[is_full]
        )
        words_left = (
            self.quotas[source]
            - epoch * self.sizes[source]
            - position * self.block_words
        )
        slot = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            len(source)
        )
        return (
            np.full(len(source), shard),
            slot,
            source,
            epoch,
            block,
            np.minimum(words_left, self.block_words),
        )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of draws per source before this shard and within it.

        Bisects the shard range down to this shard. The first half's counts are a multinomial sample weighted by the
        range's draws. Any excess over a source's available draws is resampled, so the counts sum to the targets.
        """
        start = 0
        end = self.shards
        prior_draws = np.zeros_like(self.draws)
        range_draws = self.draws
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            sampled = np.zeros_like(range_draws)
            while shortfall := (middle - start) * self.shard_blocks - sampled.sum():
                remaining = range_draws - sampled
                sampled += np.minimum(
                    rng.multinomial(shortfall, remaining / remaining.sum()), remaining
                )
            if shard < middle:
                end, range_draws = middle, sampled
            else:
                start = middle
                prior_draws = prior_draws + sampled
                range_draws = range_draws - sampled
        return prior_draws, range_draws


def _slot_batches(
    schedule: _Schedule, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        for shard in batch["id"].to_pylist():
            yield pa.record_batch(list(schedule.slots(shard)), names=_SLOT_COLUMNS)


def _split_words() -> Column:
    """Split ``row.text`` into words, preserving each word's trailing whitespace."""
    return F.regexp_extract_all(
        "row.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )


def _extract_span(words: Column, span: Column) -> Column:
    return F.array_join(
        F.slice(words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")),
        "",
    )
