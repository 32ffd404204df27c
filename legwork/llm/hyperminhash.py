"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's 64-bit hashes are bucketed by their leading bits. For the minimum hash in each bucket, a 16-bit *register*
stores only the number of leading zeros and the mantissa bits after the first set bit. 0 marks an empty bucket.
"""

import numpy as np

BUCKET_BITS, MANTISSA_BITS = 9, 10
NUM_REGISTERS = 1 << BUCKET_BITS

# The probability that two sets share no LSH band is 2e-9 at Jaccard similarity 0.85, 8e-6 at 0.8 and 0.996 at 0.3.
BANDS, BAND_REGISTERS = 64, 8

# Number of hash bits after the bucket prefix that a double can represent exactly.
_VALUE_BITS = 53


def build_sketch(sorted_hashes: np.ndarray) -> np.ndarray:
    buckets = sorted_hashes >> np.uint64(64 - BUCKET_BITS)
    is_bucket_min = np.append(True, buckets[1:] != buckets[:-1])[: len(buckets)]
    values = sorted_hashes[is_bucket_min] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _VALUE_BITS
    ) | np.uint64(1)
    fraction, bit_length = np.frexp(values)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(NUM_REGISTERS, np.uint16)
    registers[buckets[is_bucket_min]] = (
        _VALUE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers


class BandHasher:
    """Hashes a sketch into LSH band keys. The seed is fixed, so every instance produces the same keys."""

    def __init__(self):
        rng = np.random.RandomState(0)
        probe_order = rng.random_sample((NUM_REGISTERS, NUM_REGISTERS)).argsort(axis=1)
        self._donors = [
            np.ascontiguousarray(chunk)
            for chunk in np.split(probe_order, [4, 16, 64], axis=1)
        ]
        self._factors = rng.randint(
            1 << 64, size=(BANDS, BAND_REGISTERS), dtype=np.uint64
        ) | np.uint64(1)

    def keys(self, registers: np.ndarray) -> np.ndarray:
        return (
            (self._filled(registers).reshape(BANDS, -1) * self._factors)
            .sum(axis=1)
            .view(np.int64)
        )

    def _filled(self, registers: np.ndarray) -> np.ndarray:
        """Densify the sketch by filling each empty bucket from the first non-empty one in its own probe order.

        Without densification, short texts would all collide on their empty bands.
        """
        densified = registers.copy()
        for probe_order in self._donors:
            empty = np.flatnonzero(densified == 0)
            if len(empty):
                candidates = registers.take(probe_order[empty])
                densified[empty] = candidates[
                    np.arange(len(empty)), (candidates != 0).argmax(axis=1)
                ]
        return densified


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return, for each set size, the probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros."""
    bounds = 2.0 ** -np.arange(BUCKET_BITS, BUCKET_BITS + _VALUE_BITS + 1)
    return np.diff(np.exp(np.outer(set_sizes, np.log1p(-bounds))))


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    probs: np.ndarray,
    other_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of one sketch to each other sketch, and the number of buckets used.

    Different hashes can produce equal registers, so the expected number of collisions between disjoint sets of these
    sizes is subtracted.
    """
    matches = np.count_nonzero(
        (other_registers == registers) & (registers != 0), axis=1
    )
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    expected_collisions = NUM_REGISTERS * (other_probs @ probs) / (1 << MANTISSA_BITS)
    return (matches - expected_collisions) / num_occupied, num_occupied
