"""License notice detection using conditional compression.

A block of text is a candidate if it shares a word trigram with any template. It is compressed once without a
dictionary and once with each template as a Zstandard raw dictionary: the more of the block a template matches, the
more bytes it saves. The templates that save the most are then compared with the block word by word, since the few
words that distinguish two licenses barely affect the compressed size. Case, punctuation and line breaks are ignored.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property
from itertools import compress, count
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscape.llm.corpus import unpack_rows
from hubscape.llm.execution import apply_text_udf
from hubscape.llm.license_texts import TEMPLATES, Template
from hubscape.operators.groups import evaluate_once

_WORD_PATTERN = re.compile(r"[^\W_]+")
_NGRAM_SIZE = 3
_COMPRESSION_LEVEL = 19
_NOTICE_TYPE = (
    "struct<license: string, start: bigint, end: bigint, saved_bytes: int, similarity: double, "
    "differences: array<struct<expected: string, found: string>>>"
)


class Notice(NamedTuple):
    """A license notice found at ``text[start:end]``, with its differences from the template."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
    top_k: int = 4,
) -> DataFrame:
    """Add ``notices``, each text's :class:`Notice` values in order, and their sorted, distinct ``licenses``.

    Similarity is the number of matching words divided by the length of the template or the passage, whichever is
    longer. An exact match has similarity 1 and no differences. A notice must reach ``min_similarity`` and contain all
    of its template's numbers, acronyms and license identifier words. Templates are verified ``top_k`` at a time, in
    descending order of bytes saved, until one matches; ties go to the first.

    Each text is scanned in full and independently, without a shuffle. Null and empty texts have no notices. Other
    columns are ignored and passed through, unless an output column has the same name.
    """
    notices = apply_text_udf(
        F.col("row.text"),
        _LicenseScanner(templates, min_similarity, top_k),
        f"array<{_NOTICE_TYPE}>",
    )
    return unpack_rows(
        evaluate_once(docs.select(F.struct("*").alias("row")), notices=notices),
        licenses=F.array_sort(F.array_distinct("notices.license")),
        notices=F.col("notices"),
    )


class _LicenseScanner:
    """Finds the notices in a text. ``start`` and ``end`` are word offsets internally, character offsets on output."""

    def __init__(
        self, templates: Sequence[Template], min_similarity: float, top_k: int
    ) -> None:
        self.templates = list(templates)
        self.min_similarity = min_similarity
        self.winners = top_k
        self.wordings = [_tokenize(template.text) for template in templates]
        if not templates or min(map(len, self.wordings)) < _NGRAM_SIZE or top_k < 1:
            raise ValueError(
                f"a scan needs a winner, and templates of at least {_NGRAM_SIZE} words"
            )
        self.essentials = [_get_required_words(template) for template in templates]
        # Map each n-gram to the length of the longest template containing it, which bounds the search window.
        self.reach = {
            ngram: len(words)
            for words in sorted(self.wordings, key=len)
            for ngram in _word_ngrams(words)
        }
        self.longest = round(max(self.reach.values()) / min_similarity)

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """A compressor with no dictionary, then one per template. Built in each task, as they cannot be pickled."""
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        dicts = [
            zstandard.ZstdCompressionDict(_encode_words(words), dict_type=dict_type)
            for words in self.wordings
        ]
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data=dictionary)
            for dictionary in (None, *dicts)
        ]

    def __call__(self, data: bytes) -> list[Notice]:
        text = data.decode(errors="replace")
        words, notices = _tokenize(text), []
        matches = [
            notice
            for start, end in self._blocks(words)
            for notice in self._notices(words, start, end)
        ]
        # Deduplicate: overlapping blocks can match the same notice twice, and one match may be truncated.
        for notice in sorted(matches, key=lambda notice: notice.start):
            if notices and notice.start < notices[-1].end:
                notices[-1] = max(notices[-1], notice, key=_match_score)
            else:
                notices.append(notice)
        spans = (
            [match.span() for match in _WORD_PATTERN.finditer(text)] if notices else []
        )
        return [
            notice._replace(start=spans[notice.start][0], end=spans[notice.end - 1][1])
            for notice in notices
        ]

    def _blocks(self, words: list[str]) -> list[tuple[int, int]]:
        """Return the word ranges around matching n-grams, merging overlapping or adjacent ones up to a size limit."""
        blocks = []
        for position in compress(
            count(), map(self.reach.__contains__, _word_ngrams(words))
        ):
            max_span = round(
                self.reach[tuple(words[position : position + _NGRAM_SIZE])]
                / self.min_similarity
            )
            start = max(position + _NGRAM_SIZE - max_span, 0)
            end = min(position + max_span, len(words))
            if (
                blocks
                and start <= blocks[-1][1]
                and end - blocks[-1][0] <= 4 * self.longest
            ):
                blocks[-1] = min(blocks[-1][0], start), max(blocks[-1][1], end)
            else:
                blocks.append((start, end))
        return blocks

    def _notices(self, words: list[str], start: int, end: int) -> Iterator[Notice]:
        """Yield a block's notices in order by finding the best match and recursing on both sides of it."""
        block = words[start:end]
        if self.reach.keys().isdisjoint(_word_ngrams(block)):
            return
        encoded = _encode_words(block)
        baseline, *conditional_sizes = (
            len(compressor.compress(encoded)) for compressor in self.compressors
        )
        ranking = sorted(
            (size, index)
            for index, size in enumerate(conditional_sizes)
            if size < baseline
        )
        while ranking:
            cutoff = ranking[: self.winners][-1][0]
            matches = (
                self._confirm(block, index, baseline - size)
                for size, index in ranking
                if size <= cutoff
            )
            if best := max(filter(None, matches), key=_match_score, default=None):
                yield from self._notices(words, start, start + best.start)
                yield best._replace(start=start + best.start, end=start + best.end)
                yield from self._notices(words, start + best.end, end)
                return
            ranking = [(size, index) for size, index in ranking if size > cutoff]

    def _confirm(
        self, block: list[str], template_index: int, saved_bytes: int
    ) -> Notice | None:
        """Align a template with the block around their longest common run of words; return a notice if they match."""
        expected = self.wordings[template_index]
        anchor = SequenceMatcher(
            None, expected, block, autojunk=False
        ).find_longest_match()
        padding = round(len(expected) / self.min_similarity) - len(expected)
        window_start = max(anchor.b - anchor.a - padding, 0)
        window = block[window_start : anchor.b - anchor.a + len(expected) + padding]
        *runs, _ = SequenceMatcher(
            None, expected, window, autojunk=False
        ).get_matching_blocks()
        matched_words = [
            word for run in runs for word in expected[run.a : run.a + run.size]
        ]
        if not matched_words or not self.essentials[template_index].issubset(
            matched_words
        ):
            return None
        start = window_start + runs[0].b
        end = window_start + runs[-1].b + runs[-1].size
        similarity = len(matched_words) / max(len(expected), end - start)
        if similarity < self.min_similarity:
            return None
        found = block[start:end]
        differences = [
            (" ".join(expected[a:a_end]), " ".join(found[b:b_end]))
            for tag, a, a_end, b, b_end in SequenceMatcher(
                None, expected, found, autojunk=False
            ).get_opcodes()
            if tag != "equal"
        ]
        return Notice(
            self.templates[template_index].license,
            start,
            end,
            saved_bytes,
            similarity,
            differences,
        )


def _tokenize(text: str) -> list[str]:
    return " ".join(_WORD_PATTERN.findall(text)).lower().split()


def _get_required_words(template: Template) -> set[str]:
    """Return the template words that distinguish its license: version numbers, acronyms and SPDX identifier words."""
    identifier_words = _tokenize(template.license)
    terms = _WORD_PATTERN.findall(template.text)
    return {
        term.lower()
        for term in terms
        if term.isdigit() or term.lower() in identifier_words or term[1:].isupper()
    }


def _word_ngrams(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(_NGRAM_SIZE)))


def _encode_words(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _match_score(notice: Notice) -> float:
    """Estimate the number of words that match the template minus the number that do not."""
    return (2 * notice.similarity - 1) * (notice.end - notice.start)
