"""Language identification with a nearest-centroid classifier over character n-grams.

Each text is encoded as an L2-normalized TF-IDF vector of its hashed 1- to 3-grams. Each language has several
centroids to cover different registers and scripts. A text is assigned the language of the centroid with the highest
cosine similarity, unless it scores lower than nearly all training texts of that language.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hubscape.llm.corpus import unpack_rows
from hubscape.llm.execution import (
    map_groups,
    map_rows,
    apply_text_udf,
    create_broadcast_dataframe,
    create_dataframe,
)
from hubscape.llm.kmeans_tree import kmeans
from hubscape.llm.sampling import is_sampled
from hubscape.operators.groups import evaluate_once
from hubscape.operators.tasks import to_numpy_arrays
from hubscape.sources.outputs import Output

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_FEATURE_BITS = 16
_LONGEST_NGRAM = 3
_ODD_MULTIPLIER = 0x9E3779B1
_OTHER, _MARK, _LETTER = range(3)
_CENTROID_TYPE = "lang string, number int, centroid binary"


@dataclass(frozen=True)
class Vectorizer:
    """Converts texts to sparse vectors. ``kinds`` maps each code point to its class: letter, mark or other."""

    kinds: np.ndarray
    idf: np.ndarray | None = None

    def counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and their counts. Separators between words collapse to a single space."""
        code_points = np.frombuffer(
            f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
        )
        char_classes = self.kinds.take(code_points)
        if char_classes.max() < _LETTER:
            return code_points[:0], code_points[:0]
        in_word = char_classes != _OTHER
        code_points = np.where(in_word, code_points, ord(" "))[
            np.append(True, in_word[1:] | in_word[:-1])
        ]
        ngrams = [code_points * _ODD_MULTIPLIER]
        for length in range(1, _LONGEST_NGRAM):
            prefix_hashes = ngrams[-1][:-1]
            ngrams.append(
                ((prefix_hashes ^ prefix_hashes >> 15) + code_points[length:])
                * _ODD_MULTIPLIER
            )
        return np.unique(
            np.concatenate(ngrams) >> (32 - _FEATURE_BITS), return_counts=True
        )

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and their L2-normalized TF-IDF weights."""
        features, counts = self.counts(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, weights / (np.linalg.norm(weights) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """A matrix with unit ``centroids`` as columns, their ``languages``, and a minimum score for each language."""

    vectorizer: Vectorizer
    centroids: np.ndarray
    languages: list[str]
    least_scores: dict[str, float]

    def classify(self, text: bytes) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the score is too low to accept."""
        features, weights = self.vectorizer.vector(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        similarities = weights @ self.centroids.take(features, axis=0)
        language = self.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        return language, score, score < self.least_scores.get(language, 0)

    def save(self, output: Output) -> None:
        """Save the model to ``output``, overwriting any existing model."""
        spark = output.spark
        centroids = [
            (lang, index, self.centroids[:, index].tobytes())
            for index, lang in enumerate(self.languages)
        ]
        output.write_data_folder(
            {
                "weights": create_dataframe(
                    spark, [(self.vectorizer.idf,)], "idf array<float>"
                ),
                "centroids": create_dataframe(spark, centroids, _CENTROID_TYPE),
                "limits": create_dataframe(
                    spark,
                    list(self.least_scores.items()),
                    "lang string, least_score double",
                ),
            }
        )

    @classmethod
    def load(cls, output: Output) -> Self:
        """Load the model stored at ``output``."""
        weights, centroids, thresholds = output.read_data_folder(
            "weights", "centroids", "limits"
        )
        vectorizer = Vectorizer(
            _build_character_classes(), np.array(weights.first().idf, np.float32)
        )
        return cls(
            vectorizer,
            *_stack_centroids(centroids.collect()),
            dict(thresholds.collect()),
        )


def train_language_model(
    docs: DataFrame,
    num_centroids: int = 4,
    max_examples: int = 1000,
    rejection_rate: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with no language or no letters.

    Document frequencies and rejection thresholds are computed from all rows, including duplicates. Each language's
    threshold is the ``rejection_rate`` quantile of the scores of its correctly classified training texts. Up to
    ``num_centroids`` centroids per language are fitted on at most ``max_examples`` distinct texts, sampled by hash.
    More than :data:`MAX_LANGUAGES` languages raise ``ValueError``, to bound the size of the model sent to executors.
    """
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        F.col("lang").cast("string").alias("lang"),
        F.col("text").cast("binary").alias("text"),
        F.xxhash64(F.lit(seed), "text").alias("draw"),
    )
    counts = (
        labelled.groupBy("lang")
        .agg(F.count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"a model has at most {MAX_LANGUAGES} languages")
    with_counts = labelled.join(
        create_broadcast_dataframe(
            docs.sparkSession, counts, "lang string, texts bigint"
        ),
        "lang",
    )
    examples = with_counts.filter(
        is_sampled(F.col("draw"), max_examples / F.col("texts"))
    ).distinct()

    vectorizer = _fit_vectorizer(labelled.select("text"))
    fit_centroids = partial(
        _fit_language_centroids, vectorizer, num_centroids, max_examples, seed
    )
    centroid_rows = map_groups(
        examples, ["lang"], fit_centroids, _CENTROID_TYPE
    ).collect()
    model = LanguageModel(vectorizer, *_stack_centroids(centroid_rows), {})

    # Bucket scores into thousandths to bound the size of the histogram used by the exact percentile.
    min_score = F.percentile(F.floor(F.col("score") * 1000), rejection_rate) / 1000
    correct_predictions = identify_language(labelled, model).filter(
        "nearest_language = lang"
    )
    return replace(
        model,
        least_scores=dict(correct_predictions.groupBy("lang").agg(min_score).collect()),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``nearest_language``, its cosine similarity ``score``, and ``language`` (``und`` if the score is too low).

    Each text is classified in full and independently, without a shuffle. Null texts and texts with no letters get
    ``und`` with score 0, as do all texts if the model had no training data. Ties go to the language that sorts first
    by code point. Other columns are ignored and passed through, unless an output column has the same name.
    """
    prediction = apply_text_udf(
        F.col("row.text"),
        model.classify,
        "nearest string, score double, rejected boolean",
    )
    return unpack_rows(
        evaluate_once(docs.select(F.struct("*").alias("row")), verdict=prediction),
        nearest_language=F.col("verdict.nearest"),
        score=F.col("verdict.score"),
        language=F.when(F.col("verdict.rejected"), UNDETERMINED).otherwise(
            F.col("verdict.nearest")
        ),
    )


def _stack_centroids(centroids: Sequence[Row]) -> tuple[np.ndarray, list[str]]:
    """Return a matrix with one centroid per column, sorted by language, and the language of each column."""
    centroids = sorted(centroids)
    matrix = np.frombuffer(
        b"".join(row.centroid for row in centroids), np.float32
    ).reshape(-1, 2**_FEATURE_BITS)
    return np.ascontiguousarray(matrix.T), [row.lang for row in centroids]


def _build_character_classes() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    char_classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _fit_vectorizer(texts: DataFrame) -> Vectorizer:
    vectorizer = Vectorizer(_build_character_classes())
    total_idx = 2**_FEATURE_BITS

    def count_doc_frequencies(rows: Iterator) -> Iterator[tuple[int, int]]:
        doc_freq = np.zeros(total_idx + 1, np.int64)
        for row in rows:
            doc_freq[vectorizer.counts(row.text)[0]] += 1
            doc_freq[total_idx] += 1
        return zip(np.flatnonzero(doc_freq).tolist(), doc_freq[doc_freq > 0].tolist())

    partial_counts = map_rows(
        texts, count_doc_frequencies, "feature int, holders bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freq = np.bincount(
        *to_numpy_arrays(totals, "feature", "holders"), total_idx + 1
    )
    return replace(
        vectorizer,
        idf=1
        + np.log(
            (1 + doc_freq[total_idx]) / (1 + doc_freq[:total_idx]), dtype=np.float32
        ),
    )


def _fit_language_centroids(
    vectorizer: Vectorizer, clusters: int, max_examples: int, seed: int, drawn: list
) -> Iterator[tuple]:
    """Cluster one language's sampled examples and yield the L2-normalized centroids."""
    examples = sorted(drawn, key=lambda example: example.draw)[:max_examples]
    vectors = [vectorizer.vector(example.text) for example in examples]
    active_features = np.unique(np.concatenate([features for features, _ in vectors]))
    matrix = np.zeros((len(vectors), len(active_features)), np.float32)
    for row, (features, weights) in zip(matrix, vectors):
        row[np.searchsorted(active_features, features)] = weights
    for index, cluster_mean in enumerate(
        kmeans(matrix, clusters, np.random.default_rng(seed))[0]
    ):
        centroid = np.zeros(2**_FEATURE_BITS, np.float32)
        centroid[active_features] = cluster_mean / (np.linalg.norm(cluster_mean) or 1)
        yield examples[0].lang, index, centroid.tobytes()
