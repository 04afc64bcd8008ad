"""Packing of documents into training batches, minimizing padding for a given number of length buckets.

Sequences are padded to the upper boundary of their length bucket. The boundaries are optimal for the length
histogram of the whole corpus, and each bucket's sequences are assigned to batches that fit a token budget.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscape.llm.corpus import KEY, to_keyed_rows, to_distinct_keyed_rows
from hubscape.llm.execution import (
    map_rows,
    apply_text_udf,
    create_broadcast_dataframe,
    materialize,
    with_offsets,
)
from hubscape.llm.tokens import Tokenizer
from hubscape.operators.tasks import to_numpy_arrays

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Packing:
    """A batching plan. ``boundaries`` holds the padded length of each bucket."""

    docs: DataFrame
    tokenizer: Tokenizer
    max_length: int
    boundaries: list[int]
    placed: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its token range in the document, bucket, batch and batch position."""
        return self.placed.select(
            "doc_id",
            "first_token",
            "n_tokens",
            "bucket",
            "padded_length",
            "batch",
            "position",
        )

    def batches(self, pad_id: int) -> DataFrame:
        """Return one row per ``batch`` with its ``doc_ids``, unpadded ``lengths`` and padded ``input_ids``."""
        tokenizer = self.tokenizer
        max_length = self.max_length

        def tokenize_and_chunk(rows: Iterator) -> Iterator[tuple]:
            for row in rows:
                tokens = tokenizer(row.text or b"")
                for start in range(0, len(tokens), max_length):
                    yield row.doc, row.tie, start, tokens[start : start + max_length]

        texts = to_distinct_keyed_rows(self.docs).select(
            *KEY, F.col("row.text").cast("binary").alias("text")
        )
        chunks = map_rows(
            texts,
            tokenize_and_chunk,
            "doc bigint, tie bigint, first_token bigint, tokens array<int>",
        )
        padded = F.concat(
            "tokens",
            F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens")),
        )
        sequence = F.struct("position", "doc_id", "n_tokens", padded.alias("ids"))
        return (
            self.placed.join(chunks, [*KEY, "first_token"])
            .groupBy("batch", "padded_length")
            .agg(F.sort_array(F.collect_list(sequence)).alias("held"))
            .selectExpr(
                "batch",
                "padded_length",
                "held.doc_id as doc_ids",
                "held.n_tokens as lengths",
                "held.ids as input_ids",
            )
        )


def pack_by_length(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> Packing:
    """Plan batches of at most ``batch_tokens`` tokens, including padding, using up to ``buckets`` length buckets.

    Texts longer than ``max_length`` tokens are split into multiple sequences, never truncated. Batches are numbered
    consecutively from 0, and only the last batch of each bucket can be partial. Sequences are shuffled by ``seed``.

    A null or empty text yields one zero-length sequence with no bucket or batch. Every row is packed, including
    rows with null or duplicate ids and exact duplicate rows. Other columns are ignored.
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold a sequence of max_length tokens"
        )
    lengths = materialize(
        to_keyed_rows(docs).select(
            *KEY,
            F.col("row.doc_id").alias("doc_id"),
            F.xxhash64(F.lit(seed), "row.doc_id", "row.text").alias("shuffle"),
            apply_text_udf(
                F.col("row.text"), lambda text: len(tokenizer(text)), "bigint"
            ).alias("length"),
        )
    )
    sequences = lengths.withColumn(
        "first_token",
        F.expr(f"explode(sequence(0L, greatest(length - 1, 0), {max_length}))"),
    ).withColumn(
        "n_tokens", F.expr(f"cast(least(length - first_token, {max_length}) as int)")
    )
    non_empty = sequences.filter("n_tokens > 0")

    # Safe to collect: the histogram has at most max_length rows, regardless of corpus size.
    values, counts = to_numpy_arrays(
        non_empty.groupBy("n_tokens").count().toArrow().sort_by("n_tokens"),
        "n_tokens",
        "count",
    )
    boundaries = optimal_boundaries(values, counts, buckets)
    bucket_ids = np.searchsorted(boundaries, values)
    rows_per_batch = batch_tokens // boundaries
    batch_counts = -(
        -np.bincount(bucket_ids, counts).astype(np.int64) // rows_per_batch
    )
    bucket_columns = (
        np.arange(len(boundaries)),
        boundaries,
        rows_per_batch,
        np.cumsum(batch_counts) - batch_counts,
    )
    bucket_lookup = create_broadcast_dataframe(
        docs.sparkSession,
        list(
            zip(
                values.tolist(),
                *(column[bucket_ids].tolist() for column in bucket_columns),
            )
        ),
        "n_tokens int, bucket int, padded_length int, rows_per_batch int, first_batch bigint",
    )
    padding = (boundaries[bucket_ids] - values) @ counts
    log.info(
        "%d tokens and %d of padding in %d batches",
        values @ counts,
        padding,
        batch_counts.sum(),
    )

    sort_key = F.xxhash64("shuffle", "first_token")
    ranked = with_offsets(
        non_empty.join(bucket_lookup, "n_tokens"),
        "bucket",
        sort_key,
        KEY,
        F.lit(1),
        "rank",
    )
    assignments = ranked.selectExpr(
        "*",
        "first_batch + rank div rows_per_batch as batch",
        "cast(rank % rows_per_batch as int) as position",
    ).unionByName(sequences.filter("n_tokens = 0"), allowMissingColumns=True)
    return Packing(docs, tokenizer, max_length, boundaries.tolist(), assignments)


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return up to ``buckets`` boundaries that minimize padding for a histogram of ascending ``lengths``.

    Uses dynamic programming: ``cost[end]`` is the minimum padded token count for the first ``end`` lengths, and
    each iteration allows one more bucket. The optimal start of the last bucket is non-decreasing in its end, so
    each iteration can use the divide-and-conquer optimization.
    """
    lengths = lengths.astype(np.int64)
    if len(lengths) <= buckets:
        return lengths
    prefix_counts = np.append(0, np.cumsum(counts))
    cost = np.append(0, lengths) * prefix_counts
    backpointers = []
    for _ in range(buckets - 1):
        next_cost = np.zeros_like(cost)
        best_starts = np.zeros_like(cost)
        ranges = [(1, len(lengths), 0, len(lengths) - 1)]
        while ranges:
            min_end, max_end, min_start, max_start = ranges.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                starts = slice(min_start, min(max_start + 1, end))
                costs = cost[starts] + lengths[end - 1] * (
                    prefix_counts[end] - prefix_counts[starts]
                )
                start = min_start + int(costs.argmin())
                next_cost[end], best_starts[end] = costs[start - min_start], start
                ranges += [
                    (min_end, end - 1, min_start, start),
                    (end + 1, max_end, start, max_start),
                ]
        cost = next_cost
        backpointers.append(best_starts)
    ends = [len(lengths)]
    for best_starts in reversed(backpointers):
        ends.append(best_starts[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]
