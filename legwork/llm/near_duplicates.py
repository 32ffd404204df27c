"""Near-duplicate detection on word shingles with HyperMinHash.

Documents with identical shingle sets are deduplicated first. The rest become candidates if any LSH band of their
compressed registers matches. A collision-corrected Jaccard estimate filters out clear non-matches, and the
remaining pairs are verified on the full sets, so there are no false positives.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, expr, size

from legwork.llm.corpus import (
    doc_id,
    select_id_and_text,
    map_texts,
    small_arrow_batches,
    unpack_row,
    pack_row,
)
from legwork.llm.hyperminhash import (
    BandHasher,
    estimate_jaccard,
    build_sketch,
    leading_zero_probabilities,
)
from legwork.llm.linking import BlockSize, Matcher, Verifier, with_component_ids
from legwork.scaling.joins import prepare_join_side
from legwork.scaling.scratch import materialize, materialize_result

# Skip verification when a pair's estimate is more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 7


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block: BlockSize = BlockSize(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept`` flag.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle yields one shingle of
    all its words. Documents are linked if the Jaccard similarity of their sets is at least ``threshold``, and links
    are transitive. The LSH bands are tuned for thresholds of 0.8 and above.

    A null or blank text has no shingles and no links. Duplicate rows each get their document's result. Different
    texts with the same id share that id's links. A row with a null id joins the component of a document with an
    identical set if there is one, and is otherwise kept with a null component.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    verifier = Verifier(
        partial(_compute_shingle_sets, shingle_words),
        partial(_build_matcher, min_jaccard),
        partial(_prune_candidates, min_jaccard),
    )
    texts = select_id_and_text(docs)

    def build_result() -> DataFrame:
        sketches = materialize(_compute_sketches(shingle_words, texts)).withColumn(
            "evidence_bytes", 8 * col("n_shingles")
        )
        components = with_component_ids(sketches, texts, verifier, block)
        return components.selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )

    with small_arrow_batches(docs.sparkSession):
        return materialize_result(docs.sparkSession, build_result)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one document per component: the rows whose id :func:`find_near_duplicates` marks as ``kept``."""
    components = find_near_duplicates(docs, threshold, shingle_words)
    duplicate_ids = (
        components.groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
        .where("NOT kept")
        .select("doc_id")
    )
    return unpack_row(
        docs.select(pack_row(), doc_id()).join(
            prepare_join_side(materialize(duplicate_ids)), "doc_id", "left_anti"
        )
    )


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
    ).take(encoded.indices.to_numpy())
    for doc_words in np.split(word_hashes, words.offsets.to_numpy()[1:-1]):
        width = min(shingle_words, len(doc_words))
        shingles = np.zeros(len(doc_words) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            shingles += doc_words[offset : offset + len(shingles)]
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles ^= shingles >> np.uint64(32)
        shingles.sort()
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _compute_sketches(shingle_words: int, texts: DataFrame) -> DataFrame:
    """Compute each shingle set's size, 128-bit ``digest`` and LSH ``buckets``. An empty set has a null digest."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_hasher = BandHasher()
        for batch in batches:
            sets = list(iter_shingle_sets(batch["text"], shingle_words))
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            buckets = [
                band_hasher.keys(build_sketch(shingles)) if len(shingles) else None
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.array(buckets, pa.list_(pa.int64())),
                }
            )

    return map_texts(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _compute_shingle_sets(shingle_words: int, texts: DataFrame) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(iter_shingle_sets(batch["text"], shingle_words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "registers": pa.array(
                        [build_sketch(shingles).tobytes() for shingles in sets],
                        pa.binary(),
                    ),
                    "shingles": pa.array(
                        [np.sort(shingles.view(np.int64)) for shingles in sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    shingle_sets = map_texts(
        texts, shingle_batches, "doc_id long, registers binary, shingles array<long>"
    )
    return shingle_sets.where("size(shingles) > 0")


def _build_matcher(least: Fraction, tile: pa.Table) -> Matcher:
    sets = tile["shingles"].chunk(0)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(len(tile), -1)
    probs = leading_zero_probabilities(sizes)
    threshold = float(least)

    def matches(probe: int, candidates: np.ndarray) -> np.ndarray:
        estimate, n_occupied = estimate_jaccard(
            registers[probe], registers[candidates], probs[probe], probs[candidates]
        )
        margin = (
            ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / n_occupied)
            + 1 / n_occupied
        )
        is_match = estimate >= threshold - margin
        to_verify = candidates[is_match]
        if len(to_verify):
            probe_set = sets[probe].values.to_numpy()
            candidate_shingles = sets.take(to_verify).flatten().to_numpy()
            in_probe = (
                probe_set.take(
                    np.searchsorted(probe_set, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            overlap = np.add.reduceat(
                in_probe, np.cumsum(sizes[to_verify]) - sizes[to_verify], dtype=np.int64
            )
            is_match[is_match] = (
                overlap * least.denominator
                >= (len(probe_set) + sizes[to_verify] - overlap) * least.numerator
            )
        return is_match

    return matches


def _prune_candidates(
    least: Fraction, members: DataFrame, sets: DataFrame
) -> DataFrame:
    """Drop members with too many unshared shingles to reach the Jaccard threshold ``least``.

    This prunes, in linear time, documents that collide only because they quote the same passage. Unshared shingles
    are never in an intersection, and the union size is at least their count plus the neighborhood's minimum set size.
    """
    sets = sets.join(prepare_join_side(members.select("doc_id")), "doc_id", "left_semi")
    shingles = sets.select("doc_id", explode("shingles").alias("shingle"))
    doc_frequencies = (
        shingles.groupBy("shingle")
        .agg(count("*"), F.min("doc_id"))
        .toDF("shingle", "owners", "doc_id")
    )
    unshared_counts = (
        doc_frequencies.where("owners = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    sizes = sets.groupBy("doc_id").agg(
        F.min(size("shingles")).alias("size"), count("*").alias("texts")
    )
    # When several texts share an id, the unshared count does not apply to any single text, so ignore it.
    doc_stats = sizes.join(unshared_counts, "doc_id", "left").withColumn(
        "private", expr("if(texts = 1, nvl(private, 0), 0)")
    )
    member_stats = members.join(prepare_join_side(materialize(doc_stats)), "doc_id")
    min_sizes = materialize(
        member_stats.groupBy("leader").agg(F.min("size").alias("smallest"))
    )
    max_overlap = expr("size - private")
    min_union = expr("greatest(size, private + smallest)")
    can_match = max_overlap * least.denominator >= min_union * least.numerator
    return (
        member_stats.join(prepare_join_side(min_sizes), "leader")
        .where(can_match)
        .select(*members.columns)
    )
