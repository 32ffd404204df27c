"""Edit-distance fingerprints based on a randomised (CGK) embedding into Hamming space.

A random walk scans a text from the start. At each step it emits the current character, and a random bit that depends
only on the step and that character decides whether it advances. All texts share the same bits. After an insertion or
deletion, the walks over two texts diverge until they happen to reach matching positions, and then stay in sync. As a
result, k edits change about k squared output positions (Chakraborty, Goldenberg and Koucky, "Streaming
algorithms for embedding and computing edit distance in the low distance regime", 2016).

A fingerprint samples shared positions across the outputs of several walks. LSH banding of the samples generates
candidate pairs, which are then verified by edit distance (Zhang and Zhang, "EmbedJoin", 2017).
"""

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    length,
    lit,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    xxhash64,
)

from legwork.llm.corpus import (
    to_bytes_and_offsets,
    select_id_and_text,
    sanitize_utf8,
    release_memory,
    eager_shuffle_cleanup,
)
from legwork.llm.linking import BlockSize, Matcher, Verifier, with_component_ids
from legwork.scaling.scratch import materialize, materialize_result

# A fingerprint has one byte for each sample of each walk.
WALKS, SAMPLES, BAND_BYTES = 16, 16, 4
FINGERPRINT_BYTES = WALKS * SAMPLES

# Number of most recently read characters hashed into a sample, so that unrelated texts rarely share even a short band.
SAMPLE_CHARACTERS = 6

# Maximum edits per character for two texts to be near-duplicates. Allows about one replaced word in ten.
MAX_EDIT_RATIO = 0.1

# Texts of similar length are batched into matrices of about this many characters to vectorise the walks.
MATRIX_CHARACTERS = 4 << 20

# Stride, in characters, of the coarse search that maps an output step back to its input position.
STRIDE = 16

# Number of bins in the character histogram used to filter pairs before alignment.
HISTOGRAM_BINS = 128

# Alignment batch sizes: texts compared with one probe at once, and characters processed per chunk.
ALIGNED_TEXTS, ALIGNED_CHARACTERS = 128, 128

# Above this edit limit a smaller one is tried first, which confirms long, nearly identical texts much faster.
NARROW_LIMIT = 1024

# Rejecting a pair is cheap, so large blocks pay off: each text is replicated to fewer tiles.
TEXT_BLOCK_SIZE = BlockSize(documents=1024)


def edit_fingerprint(text: Column | str) -> Column:
    """Compute a deterministic binary fingerprint of the full text. Null and empty texts produce all zeros."""

    @arrow_udf("binary")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        embedding = EditDistanceEmbedding()
        for texts in batches:
            yield pa.array(
                [row.tobytes() for row in embedding.fingerprints(texts)], pa.binary()
            )
        release_memory()

    return fingerprint(sanitize_utf8(text))


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Estimate the embeddings' Hamming similarity as the fraction of matching samples; null if either input is null."""

    @arrow_udf("double")
    def hamming_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (
            to_bytes_and_offsets(array.fill_null(bytes(FINGERPRINT_BYTES)))[0]
            for array in (left, right)
        )
        similarities = (a == b).reshape(len(left), FINGERPRINT_BYTES).mean(axis=1)
        return pc.if_else(
            pc.and_(left.is_valid(), right.is_valid()), similarities, None
        )

    return hamming_similarity(fingerprint, other)


def find_edited_copies(
    docs: DataFrame,
    max_edits: int | None = None,
    max_share: float = MAX_EDIT_RATIO,
    block_size: BlockSize = TEXT_BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two texts are linked if their Levenshtein distance is at most ``max_share`` times the length of the longer one,
    and at most ``max_edits`` if given. Every link is verified. Exact duplicates, including null and empty texts, are
    always found, while recall for near-duplicates drops as the number of edits grows. Hundreds of scattered edits, or
    a long insertion near the start, can keep the walks out of sync and cause a false negative.

    Repeated rows each get their document's result, and different texts with the same id share that id's links. A row
    with a null id joins the component of an identical text, and otherwise gets a null ``component_id``.
    """
    texts = select_id_and_text(docs)
    verifier = Verifier(
        lambda candidates: candidates, partial(_build_matcher, max_edits, max_share)
    )
    band_starts = sequence(lit(1), lit(FINGERPRINT_BYTES), lit(BAND_BYTES))
    buckets = transform(
        band_starts,
        lambda start: xxhash64(start, substring("fingerprint", start, BAND_BYTES)),
    )

    def assign_components() -> DataFrame:
        summaries = texts.select(
            "doc_id",
            unhex(sha2("text", 256)).alias("digest"),
            edit_fingerprint("text").alias("fingerprint"),
            (4 * length("text").cast("long")).alias("evidence_bytes"),
        )
        banded = materialize(summaries).withColumn("buckets", buckets)
        return with_component_ids(banded, texts, verifier, block_size).select(
            "doc_id", "fingerprint", "component_id"
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize_result(docs.sparkSession, assign_components)


class EditDistanceEmbedding:
    """CGK random-walk embedding. The seed is fixed, so every instance produces the same fingerprints."""

    def __init__(self):
        rng = np.random.RandomState(0)
        # The random bits form one circular buffer, read from a separate offset for each character and walk. A walk
        # repeats a character until it reads a set bit.
        set_bit_positions = np.flatnonzero(np.tile(rng.randint(2, size=1 << 16), 2))
        offsets = np.arange(1 << 16)
        self._stays = (
            set_bit_positions[np.searchsorted(set_bit_positions, offsets)] - offsets + 1
        ).astype(np.uint8)
        self._spreads = rng.randint(1 << 16, size=(WALKS, 1)).astype(
            np.uint16
        ) | np.uint16(1)
        # Each sample is a reservoir of size one; precompute the steps at which it is replaced. The final position is
        # uniform over an output of any length, and usually the same for outputs of similar length.
        steps = [np.zeros((WALKS, SAMPLES))]
        while steps[-1].min() < 1 << 33:
            steps.append(
                np.minimum(
                    np.floor((steps[-1] + 1) / rng.random_sample((WALKS, SAMPLES))),
                    1 << 33,
                )
            )
        self._replacements = np.stack(steps, axis=-1).astype(np.int64)
        # The last two samples of a band share a position, so a match needs one fewer position for the same bit count.
        self._replacements[:, BAND_BYTES - 1 :: BAND_BYTES] = self._replacements[
            :, BAND_BYTES - 2 :: BAND_BYTES
        ]
        self._salts = rng.randint(1 << 32, size=SAMPLES, dtype=np.uint32)

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        lengths = pc.utf8_length(texts).to_numpy()
        result = np.zeros((len(texts), WALKS, SAMPLES), np.uint8)
        pending = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        while len(pending):
            rows, pending = np.split(
                pending, [1 + MATRIX_CHARACTERS // lengths[pending[0]]]
            )
            characters = np.zeros(
                (len(rows), math.ceil(lengths[rows[0]] / STRIDE) * STRIDE), np.uint16
            )
            for row_chars, row in zip(characters, rows):
                row_chars[: lengths[row]] = (
                    _to_code_points(texts[row].as_py()) * np.uint32(0x9E3779B1) >> 16
                )
            repeat_counts = self._walk(characters)
            repeat_counts *= (
                np.arange(len(repeat_counts))[:, None, None] < lengths[rows]
            )
            for walk in range(WALKS):
                result[rows, walk] = self._sample(
                    walk, characters, repeat_counts[:, walk]
                )
        return result

    def _walk(self, characters: np.ndarray) -> np.ndarray:
        """Return how many times each character is emitted, indexed by position, walk and text."""
        steps = np.zeros((WALKS, len(characters)), np.uint16)
        repeat_counts = np.empty((characters.shape[1], *steps.shape), np.uint8)
        for column, repeats in zip(np.ascontiguousarray(characters.T), repeat_counts):
            self._stays.take(column * self._spreads + steps, out=repeats, mode="clip")
            steps += repeats
        return repeat_counts

    def _sample(
        self, walk: int, characters: np.ndarray, repeat_counts: np.ndarray
    ) -> np.ndarray:
        """Return one byte per text and sample, hashed from the sampled step and the last characters read up to it."""
        strides = repeat_counts.reshape(-1, STRIDE, len(characters))
        totals = np.ascontiguousarray(strides.sum(axis=1, dtype=np.uint16).T)
        output_lengths = totals.sum(axis=1, dtype=np.int64)
        stride_ends = totals.cumsum(dtype=np.int64)
        steps = np.column_stack(
            [
                schedule[np.searchsorted(schedule, output_lengths) - 1]
                for schedule in self._replacements[walk]
            ]
        )

        # Offsets index the concatenated outputs, so one binary search finds the stride of every sampled step.
        offsets = (output_lengths.cumsum() - output_lengths)[:, None] + steps
        flat_idx = np.searchsorted(stride_ends, offsets, side="right")
        text_idx, stride_idx = np.divmod(flat_idx, len(strides))
        remaining = offsets - stride_ends[flat_idx] + totals[text_idx, stride_idx]
        position = stride_idx * STRIDE
        for repeats in np.moveaxis(strides[stride_idx, :, text_idx], -1, 0):
            remaining -= repeats
            position += remaining >= 0
        hashes = steps.astype(np.uint32) * np.uint32(0x85EBCA6B) ^ self._salts
        for lag in range(SAMPLE_CHARACTERS):
            hashes = (
                hashes
                ^ hashes >> 15
                ^ characters[text_idx, np.maximum(position - lag, 0)]
            ) * np.uint32(0x9E3779B1)
        return hashes * np.uint32(0xC2B2AE35) >> 24


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_ngrams(text: np.ndarray, width: int) -> np.ndarray:
    """Hash each character n-gram of length ``width``. Longer n-grams are used for longer texts and get more bits."""
    hashes = np.zeros(max(len(text) - width + 1, 0), np.uint32)
    for offset in range(width):
        hashes = (hashes + text[offset : offset + len(hashes)]) * np.uint32(0x9E3779B1)
    return hashes >> 32 - _ngram_hash_bits(width)


def _ngram_hash_bits(width: int) -> int:
    return min(2 * width + 8, 26)


def _build_matcher(max_edits: int | None, max_share: float, tile: pa.Table) -> Matcher:
    texts = [_to_code_points(text) for text in tile["text"].to_pylist()]
    lengths = np.array([len(text) for text in texts])
    histograms = np.array(
        [
            np.bincount(text % HISTOGRAM_BINS, minlength=HISTOGRAM_BINS)
            for text in texts
        ],
        np.int32,
    )
    histograms = np.ascontiguousarray(histograms[:, np.ptp(histograms, axis=0) > 0])
    class_ids = tile["class_id"].to_numpy().copy()
    is_processed = np.zeros(len(texts), bool)

    @cache
    def hash_disjoint_ngrams(row: int, width: int) -> np.ndarray:
        return _hash_ngrams(texts[row], width)[::width].copy()

    def count_missing_ngrams(probe: int, candidates: np.ndarray) -> np.ndarray:
        """Count each candidate's disjoint n-grams that are absent from the probe, a lower bound on edit distance."""
        width = max(len(texts[probe]).bit_length() // 2 - 1, 2)
        is_missing = np.ones(1 << _ngram_hash_bits(width), bool)
        is_missing[_hash_ngrams(texts[probe], width)] = False
        missing = np.flatnonzero(
            is_missing.take(
                np.concatenate(
                    [hash_disjoint_ngrams(row, width) for row in candidates.tolist()]
                )
            )
        )
        return np.diff(
            np.searchsorted(missing, np.cumsum(lengths[candidates] // width)), prepend=0
        )

    def match_candidates(probe: int, candidates: np.ndarray) -> np.ndarray:
        limits = (
            (max_share * np.maximum(lengths[candidates], lengths[probe]))
            .astype(int)
            .clip(0, max_edits)
        )
        # One edit changes the length and character histogram by at most two in total, which cheaply prunes most pairs.
        diffs = np.abs(lengths[candidates] - lengths[probe])
        is_viable = (
            (diffs <= limits)
            & (class_ids[candidates] != class_ids[probe])
            & ~(is_processed[candidates] | is_processed[probe])
        )
        diffs[is_viable] += np.abs(
            histograms[candidates[is_viable]] - histograms[probe]
        ).sum(axis=1)
        is_viable &= diffs <= 2 * limits
        if is_viable.any():
            is_viable[is_viable] = (
                count_missing_ngrams(probe, candidates[is_viable]) <= limits[is_viable]
            )
        pending = np.flatnonzero(is_viable)
        while len(pending):
            batch, pending = np.split(pending, [ALIGNED_TEXTS])
            is_match = batch_within_edit_distance(
                texts[probe], [texts[row] for row in candidates[batch]], limits[batch]
            )
            class_ids[np.isin(class_ids, class_ids[candidates[batch[is_match]]])] = (
                class_ids[probe]
            )
            pending = pending[class_ids[candidates[pending]] != class_ids[probe]]
        return class_ids[candidates] == class_ids[probe]

    # Copies are closer to their original than to each other, so matching leaders first avoids most alignments.
    for leader in np.flatnonzero(
        tile["doc_id"].to_numpy() == tile["leader"].to_numpy()
    ):
        match_candidates(leader, np.arange(len(texts)))
        is_processed[leader] = True
    return match_candidates


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """Return whether the edit distance between two arrays of characters or code points is at most ``limit``."""
    return bool(
        batch_within_edit_distance(
            a.view(np.uint32), [b.view(np.uint32)], np.array([limit])
        )[0]
    )


def batch_within_edit_distance(
    text: np.ndarray, candidates: list[np.ndarray], limits: np.ndarray
) -> np.ndarray:
    """Return whether each candidate's edit distance from ``text`` is at most its limit.

    The dynamic programming matrix has one column per character of ``text``. Only the band of rows reachable within
    the limit is stored, encoded as the distance in its top row and the vertical deltas (-1, 0 or 1) between rows.
    """
    is_match = np.zeros(len(candidates), bool)
    if limits.max() > NARROW_LIMIT:
        is_match = batch_within_edit_distance(text, candidates, limits // 8)
    length_diffs = np.array([len(candidate) for candidate in candidates]) - len(text)
    pending = np.flatnonzero(~is_match & (np.abs(length_diffs) <= limits))

    # Each band starts with padding rows above the candidate. They match nothing, and their distances decrease to zero.
    padding = (limits - length_diffs) // 2
    rows = np.arange(limits.max() + ALIGNED_CHARACTERS + 1)
    padded = np.full((len(candidates), len(text) + len(rows)), 0xFFFFFFFF, np.uint32)
    for i in pending.tolist():
        padded[i, padding[i] : padding[i] + len(candidates[i])] = candidates[i]
    top_distances = padding[pending]
    deltas = np.where(rows < padding[pending, None], np.int8(-1), np.int8(1))
    above_diagonal = rows < (padding + length_diffs)[:, None]

    for start in range(0, len(text), ALIGNED_CHARACTERS):
        if not len(pending):
            break
        chunk = text[start : start + ALIGNED_CHARACTERS].tolist()
        next_deltas = _advance_myers_bands(
            deltas, padded[pending, start : start + len(rows)], chunk
        )
        top_distances = (
            top_distances + len(chunk) + next_deltas[:, : len(chunk)].sum(axis=1)
        )
        deltas = np.ones_like(next_deltas)
        deltas[:, : -len(chunk) - 1] = next_deltas[:, len(chunk) : -1]
        # Prune early: distances never decrease along a diagonal, and this diagonal ends at the final edit distance.
        within_limit = (
            top_distances + (deltas * above_diagonal[pending]).sum(axis=1)
            <= limits[pending]
        )
        pending = pending[within_limit]
        top_distances = top_distances[within_limit]
        deltas = deltas[within_limit]
    is_match[pending] = True
    return is_match


def _advance_myers_bands(
    deltas: np.ndarray, band_chars: np.ndarray, chunk: list[int]
) -> np.ndarray:
    """Advance the bands over ``band_chars`` by one column per character in ``chunk`` and return the vertical deltas.

    Uses the bit-parallel algorithm of Myers (1999), with all bands packed into one integer. The last row of each band
    is a guard bit that stops carries from propagating into the next band.
    """

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def unpack_bits(bit_vector: int) -> np.ndarray:
        data = np.frombuffer(
            bit_vector.to_bytes(deltas.size // 8 + 1, "little"), np.uint8
        )
        return (
            np.unpackbits(data, count=deltas.size, bitorder="little")
            .view(np.int8)
            .reshape(deltas.shape)
        )

    is_guard = np.zeros(deltas.shape, bool)
    is_guard[:, -1] = True
    row_mask, top_mask, vert_pos, vert_neg = map(
        pack_bits, (~is_guard, is_guard[:, ::-1], (deltas > 0) & ~is_guard, deltas < 0)
    )
    match_masks = {char: pack_bits(band_chars == char) for char in set(chunk)}
    for char in chunk:
        match_or_neg = match_masks[char] | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | (row_mask ^ (diag_zero | vert_pos))) << 1 | top_mask
        vert_pos = (
            (vert_pos & diag_zero) << 1 | (row_mask ^ (diag_zero | horiz_pos))
        ) & row_mask
        vert_neg = diag_zero & horiz_pos & row_mask
    return unpack_bits(vert_pos) - unpack_bits(vert_neg)
