"""Shared corpus utilities for reading documents, splitting words and batching text for Python tasks."""

import string
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    split,
    struct,
    translate,
    xxhash64,
)

from legwork.session import default_settings

# A word is a sequence of characters other than ASCII whitespace.
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"

# Struct column that holds the caller's pass-through columns, to avoid name collisions inside an operator.
ROW_COLUMN = "row"

# Bytes of text a Python task processes at a time. Its array sizes are a small multiple of this or of the longest text.
SLICE_BYTES = 1 << 20


def documents_path(data_dir: str) -> str:
    return f"{data_dir}/documents.parquet"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(documents_path(data_dir))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(F.col("text"), lit("")).alias("text")


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(text, lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), sanitize_utf8())


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate the text after its first ``max_words`` words."""
    return array_join(
        F.slice(
            split(text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"),
            1,
            max_words,
        ),
        "",
    )


def seeded_fraction(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(1 << 53)


def pack_row() -> Column:
    return struct("*").alias(ROW_COLUMN)


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the :func:`pack_row` struct. ``result_cols`` replace columns of the same name or are appended."""
    original_cols = {
        name.lower(): F.col(ROW_COLUMN)[name].alias(name)
        for name in df.schema[ROW_COLUMN].dataType.names
    }
    return df.select(
        *(
            original_cols | {name: col.alias(name) for name, col in result_cols.items()}
        ).values()
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to about :data:`SLICE_BYTES` to avoid large buffers in the JVM and Python."""
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily have Spark delete shuffle files once a step's result is stored, without waiting for garbage collection."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def release_memory() -> None:
    """Release unused Arrow memory at the end of a task, since the worker stays alive during later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to batches sliced by :func:`iter_text_slices`."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(iter_text_slices(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about :data:`SLICE_BYTES` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, starts, lengths = np.unique(
            (np.cumsum(sizes) - sizes) // SLICE_BYTES,
            return_index=True,
            return_counts=True,
        )
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit each value."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. Inverse of :func:`to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
