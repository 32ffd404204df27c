"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013): in each epoch, every task trains on its partition of the sample and the updates are averaged. Scores
are then calibrated into probabilities by temperature scaling on held-out examples.

Only the model, whose size is features times languages, is collected or broadcast.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    arrow_udf,
    col,
    collect_set,
    explode,
    floor,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from legwork.llm.corpus import (
    doc_id,
    sanitize_utf8,
    release_memory,
    seeded_fraction,
    small_arrow_batches,
    unpack_row,
    pack_row,
)
from legwork.scaling.joins import prepare_join_side, null_safe_anti_join
from legwork.scaling.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# N-grams of 1 to 4 characters are hashed to feature indices. An extra intercept feature is 1 for every text.
LONGEST_NGRAM, FEATURE_BITS = 4, 18
INTERCEPT_INDEX = 1 << FEATURE_BITS
NUM_FEATURES = INTERCEPT_INDEX + 1

# Fraction of the sample held out for calibration, and the minimum document count for a language to have a holdout.
CALIBRATION_SHARE, FEWEST_TO_CALIBRATE = 0.2, 10
TEMPERATURES = np.geomspace(0.05, 20, 121)

# Each full text is augmented with excerpts of these word counts. Full texts alone are so easy to classify that neither
# the weights nor the temperature would generalise to short texts.
EXCERPT_WORDS = (1, 3, 9)

# Per-task arrays are shuffled and summed in blocks of this many values.
VALUES_PER_BLOCK = 1024
_BLOCK_SCHEMA = "block long, values binary"


@dataclass(frozen=True)
class Training:
    """Sampling settings and FTRL hyperparameters.

    ``documents_per_language`` caps the sample size. Each weight's learning rate is alpha / (beta + the norm of its
    past gradients).
    """

    documents_per_language: int = 5000
    documents_per_task: int = 1000
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.005
    l2: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def train_language_model(
    docs: DataFrame, config: Training = Training()
) -> LanguageModel:
    """Train a language classifier on the documents that have a ``lang`` label and contain at least one letter.

    Sampling is stratified by language so that rare languages are learned too, and duplicate rows are sampled once. If
    no document qualifies, the returned model has no languages.
    """
    labelled = docs.select(doc_id(), sanitize_utf8(), "lang").where(
        col("lang").isNotNull() & _has_letter()
    )
    with scratch_scope(docs.sparkSession), small_arrow_batches(docs.sparkSession):
        counts = materialize(labelled.groupBy("lang").count())
        languages = tuple(sorted(row.lang for row in counts.take(MAX_LANGUAGES + 1)))
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        model = LanguageModel(
            languages,
            _compute_idf(labelled),
            np.zeros((NUM_FEATURES, len(languages)), np.float32),
        )
        if not languages:
            return model
        sample = materialize(_sample(labelled, counts, config))
        model = replace(
            model, weights=_fit(sample.where("NOT calibrates"), model, config)
        )
        return replace(
            model, temperature=_calibrate_temperature(sample.where("calibrates"), model)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full text, and ``score``, its probability.

    Predictions depend only on the text, and ties go to the language whose name sorts first. A text that is null or has
    no letters gets ``und`` with a score of 0, as does every text if the model has no languages.
    """
    predictions = _predict(docs, model)
    return unpack_row(
        predictions, lang_pred=col("guess.lang"), score=col("guess.score")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows classified as one of the model's languages with a probability of at least ``min_score``."""
    is_identified = (col("guess.lang") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    # Predictions depend only on the text, so it is enough to materialize the digests of the few rejected texts.
    with small_arrow_batches(docs.sparkSession):
        rejected = _predict(docs.select("text"), model).where(~is_identified)
        digests = materialize(
            rejected.select(sha2("row.text", 256).alias("digest")).distinct()
        )
    return unpack_row(
        null_safe_anti_join(
            docs.select(pack_row(), sha2("text", 256).alias("digest")),
            digests,
            ["digest"],
        )
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.idf, model.weights / model.temperature)
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages, idf, weights = broadcast_model.value
        labels = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for row, text in enumerate(texts):
            if languages and text.is_valid:
                features, values = _tf_idf(text.as_py(), idf)
                probs = np.exp(_log_softmax(values @ weights.take(features, axis=0)))
                labels[row], scores[row] = languages[probs.argmax()], probs.max()
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    @arrow_udf("lang string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(predict_batch, batches)
        release_memory()

    return docs.select(
        pack_row(),
        predict_language(when(_has_letter(), sanitize_utf8())).alias("guess"),
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram feature indices and their counts. Runs of ASCII non-letters collapse to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_word_char = (code_points >= 0x80) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(is_word_char, code_points, np.uint32(ord(" ")))[
        is_word_char | np.append(True, is_word_char[:-1])
    ]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    features = []
    for start in range(LONGEST_NGRAM):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + code_points[start:]) * np.uint32(
            0x9E3779B1
        )
        features.append(hashes >> (32 - FEATURE_BITS))
    return np.unique(np.concatenate(features), return_counts=True)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalised TF-IDF vector with sublinear term frequencies and the intercept appended."""
    features, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return np.append(features, INTERCEPT_INDEX), np.append(
        values / np.linalg.norm(values), np.float32(1)
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _split_into_blocks(array: np.ndarray) -> pa.RecordBatch:
    """Split a task's partial sum into rows matching :data:`_BLOCK_SCHEMA`."""
    blocks = np.split(
        array.astype(np.float32).ravel(),
        range(VALUES_PER_BLOCK, array.size, VALUES_PER_BLOCK),
    )
    return pa.record_batch(
        {"block": range(len(blocks)), "values": [block.tobytes() for block in blocks]}
    )


def _sum_blocks(partial_sums: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the per-task arrays block by block, so that only the total is collected to the driver."""

    def sum_block(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.frombuffer(values.as_py(), np.float32)
            for batch in batches
            for values in batch["values"]
        )
        yield pa.record_batch(
            {"block": key, "values": [sum(blocks, np.zeros(1)).tobytes()]}
        )

    block_sums = sorted(
        partial_sums.groupBy("block").applyInArrow(sum_block, _BLOCK_SCHEMA).collect()
    )
    return (
        np.frombuffer(b"".join(values for _, values in block_sums)).reshape(shape)
        if block_sums
        else np.zeros(shape)
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int32)
        for batch in batches:
            doc_freqs[INTERCEPT_INDEX] += len(batch)
            for text in batch["text"]:
                doc_freqs[_count_ngrams(text.as_py())[0]] += 1
        yield _split_into_blocks(doc_freqs)

    doc_freqs = _sum_blocks(
        labelled.select("text").mapInArrow(count_doc_freqs, _BLOCK_SCHEMA),
        (NUM_FEATURES,),
    )
    return (1 + np.log((1 + doc_freqs[INTERCEPT_INDEX]) / (1 + doc_freqs))).astype(
        np.float32
    )


def _sample(labelled: DataFrame, counts: DataFrame, config: Training) -> DataFrame:
    """Draw a stratified sample: for each language, the documents with the smallest random keys (``lot``).

    Candidates are prefiltered, so only about twice as many keys as needed are sorted.
    """
    sample_size = config.documents_per_language
    keyed_docs = labelled.join(prepare_join_side(counts), "lang").withColumn(
        "lot", seeded_fraction(config.seed, "doc_id", "text")
    )
    smallest_keys = F.slice(sort_array(collect_set("lot")), 1, sample_size)
    candidates = keyed_docs.where(col("lot") * col("count") < 2 * sample_size + 20)
    cutoffs = materialize(
        candidates.groupBy("lang").agg(array_max(smallest_keys).alias("cutoff"))
    )
    sample = keyed_docs.join(prepare_join_side(cutoffs), "lang").where("lot <= cutoff")
    # Split on the text so that duplicates of a held-out text cannot leak into the training set.
    is_holdout = (seeded_fraction(config.seed, "text") < CALIBRATION_SHARE) & (
        col("count") >= FEWEST_TO_CALIBRATE
    )
    return sample.select(
        "lang", "text", "lot", is_holdout.alias("calibrates")
    ).distinct()


def _build_examples(sample: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Build examples with ``label``, ``lot`` and ``text``. Text is much cheaper to shuffle than feature vectors."""

    def sample_excerpt(num_words: int) -> Column:
        start = 1 + floor(seeded_fraction(num_words, "lot") * size("words"))
        return array_join(F.slice("words", start.cast("int"), num_words), " ")

    examples = sample.withColumn("words", split("text", r"\s+")).select(
        (array_position(lit(list(languages)), col("lang")) - 1).alias("label"),
        "lot",
        explode(F.array("text", *map(sample_excerpt, EXCERPT_WORDS))).alias("text"),
    )
    return examples.where(_has_letter())


def _vectorize_examples(
    examples: pa.Table | pa.RecordBatch, idf: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for label, text in zip(examples["label"].to_pylist(), examples["text"]):
        yield label, *_tf_idf(text.as_py(), idf)


def _compute_ftrl_weights(state: np.ndarray, config: Training) -> np.ndarray:
    """Compute the weights that minimise the cumulative loss plus penalties. The L1 penalty makes many exactly zero."""
    grad_sums, squared_grad_sums = state
    thresholded = np.clip(grad_sums, -config.l1, config.l1) - grad_sums
    return thresholded / (
        (config.beta + np.sqrt(squared_grad_sums)) / config.alpha + config.l2
    )


def _fit(sample: DataFrame, model: LanguageModel, config: Training) -> np.ndarray:
    """Fit the weights with FTRL. The state holds each weight's sums of adjusted gradients and of squared gradients."""
    examples = _build_examples(sample, model.languages)
    num_tasks = 1 + sample.count() // config.documents_per_task
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch in range(config.epochs):
        shuffled = examples.withColumn("turn", xxhash64(lit(epoch), "lot", "text"))
        updates = _train_epoch(
            shuffled.withColumn("task", pmod("turn", lit(num_tasks))),
            model.idf,
            state,
            config,
        )
        state = state + (updates / num_tasks).astype(np.float32)
    return _compute_ftrl_weights(state, config)


def _train_epoch(
    examples: DataFrame, idf: np.ndarray, state: np.ndarray, config: Training
) -> np.ndarray:
    """Run one pass over each task's examples and return the sum of the tasks' state updates."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((idf, state))

    def train_partition(partition: pa.Table) -> pa.Table:
        idf, initial_state = broadcast_state.value
        local_state = initial_state.copy()
        for label, features, values in _vectorize_examples(
            partition.sort_by("turn"), idf
        ):
            feature_state = local_state.take(features, axis=1)
            weights = _compute_ftrl_weights(feature_state, config)
            error = np.exp(_log_softmax(values @ weights))
            error[label] -= 1
            gradient = np.outer(values, error)
            squared_grad_sums = feature_state[1] + gradient**2
            sigma = (
                np.sqrt(squared_grad_sums) - np.sqrt(feature_state[1])
            ) / config.alpha
            local_state[0, features] = feature_state[0] + gradient - sigma * weights
            local_state[1, features] = squared_grad_sums
        return pa.table(_split_into_blocks(local_state - initial_state))

    updates = _sum_blocks(
        examples.groupBy("task").applyInArrow(train_partition, _BLOCK_SCHEMA),
        state.shape,
    )
    broadcast_state.destroy()
    return updates


def _calibrate_temperature(sample: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss.

    As in Platt scaling, labels are smoothed to avoid overconfidence when there are few examples.
    """
    examples = _build_examples(sample, model.languages)
    num_examples = examples.count()
    if not num_examples:
        return 1.0
    broadcast_model = sample.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )
    smoothing = 1 / (num_examples + 2)

    def compute_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (idf, weights), loss = broadcast_model.value, np.zeros(len(TEMPERATURES))
        for batch in batches:
            for label, features, values in _vectorize_examples(batch, idf):
                log_probs = _log_softmax(
                    values @ weights[features] / TEMPERATURES[:, None]
                )
                loss -= (1 - smoothing) * log_probs[
                    :, label
                ] + smoothing * log_probs.mean(axis=1)
        yield _split_into_blocks(loss)

    return float(
        TEMPERATURES[
            _sum_blocks(
                examples.mapInArrow(compute_losses, _BLOCK_SCHEMA), TEMPERATURES.shape
            ).argmin()
        ]
    )
