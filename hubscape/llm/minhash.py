"""Word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, sqrt

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from hubscape.functions.hashing import mix64

SKETCH_TYPE = (
    "n_shingles bigint, fingerprint binary, signature binary, buckets array<bigint>"
)

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketching for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``. A
    shingle is ``shingle_words`` consecutive words, with only A-Z lowercased. A pair is a candidate if all
    ``band_rows`` MinHash values match in at least one of ``bands`` bands. The signature keeps the lowest ``bits``
    bits of each value, and a candidate is pruned if its estimated similarity is more than ``margin`` standard errors
    below the threshold. With the defaults, the false negative rate is about 2e-6 at the threshold and 2e-9 at 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 51
    band_rows: int = 5
    bits: int = 4
    margin: float = 5.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.bits) < 1
        ):
            raise ValueError("the threshold must be in (0, 1], and the counts positive")

    @property
    def minima(self) -> int:
        """The number of hash functions: enough for all bands, rounded up to fill whole 64-bit words."""
        return 64 * ceil(self.bands * self.band_rows / 64)

    @property
    def least_estimate(self) -> float:
        """The estimated similarity below which a candidate is pruned."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        return self.threshold - self.margin * sqrt(
            match_prob * (1 - match_prob) / self.minima
        ) / (1 - collision_prob)

    def reaches_threshold(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts integer arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    def shingles(self, text: bytes) -> set[bytes]:
        """Return a text's shingle set. A text shorter than a shingle yields one, or none if it has no words."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return a text's shingle set as sorted, distinct 64-bit hashes."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        width = min(self.shingle_words, len(words))
        if not width:
            return words
        hashes = np.sort(
            _combine_hashes(
                [
                    words[offset : len(words) - width + 1 + offset]
                    for offset in range(width)
                ]
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sketcher(self) -> Callable[[bytes], tuple]:
        """Return a function that maps a text to a :data:`SKETCH_TYPE` tuple.

        Identical shingle sets have the same fingerprint; an empty set has a null fingerprint.
        """
        masks, multipliers = np.random.default_rng(self.seed).integers(
            0, 2**32, (2, self.minima, 1), np.uint32
        )
        multipliers |= 1
        bit_planes = np.arange(self.bits, dtype=np.uint64)[:, None]
        band_ids = np.arange(self.bands, dtype=np.uint64)

        def compute_sketch(text: bytes) -> tuple:
            hashes = self.shingle_hashes(text)
            if not len(hashes):
                return 0, None, None, None
            min_hashes = np.full(self.minima, 2**32 - 1, np.uint32)
            for start in range(0, len(hashes), _SHINGLES_PER_STEP):
                permuted = (
                    hashes[start : start + _SHINGLES_PER_STEP].astype(np.uint32) ^ masks
                )
                permuted *= multipliers
                np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            # The low bits of a product depend only on the low bits of its operands, so mix before truncating.
            min_hashes = mix64(min_hashes.astype(np.uint64))
            signature = np.packbits((min_hashes >> bit_planes & 1).astype(np.uint8))
            banded_hashes = min_hashes[: self.bands * self.band_rows].reshape(
                self.band_rows, self.bands
            )
            buckets = _combine_hashes([band_ids, *banded_hashes]).view(np.int64)
            return len(hashes), xxh3_128_digest(hashes), signature.tobytes(), buckets

        return compute_sketch

    def unpack(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Unpack signatures into an array indexed by text, bit plane and 64-bit word."""
        return np.frombuffer(b"".join(signatures), np.uint64).reshape(
            -1, self.bits, self.minima // 64
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate an unpacked signature's Jaccard similarity to each candidate, correcting for random collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(signature ^ candidates, axis=1)
        ).sum(axis=1)
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.minima - collision_prob) / (1 - collision_prob)


def _combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    combined = parts[0]
    for part in parts[1:]:
        combined = combined * _ODD_MULTIPLIER + part
    return mix64(combined)
