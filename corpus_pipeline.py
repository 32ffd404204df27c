"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results are materialized
as Parquet, so executor loss only recomputes the current stage. Every stage except the last preserves its input
columns. See each operator for how it handles null, empty and duplicate rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from legwork.llm.corpus import read_documents, unpack_row, pack_row
from legwork.llm.exact_duplicates import drop_exact_duplicates
from legwork.llm.language import filter_by_language_score, train_language_model
from legwork.llm.mixing import round_robin_weights, mix_documents
from legwork.llm.near_duplicates import drop_near_duplicates
from legwork.llm.packing import pack_documents
from legwork.llm.queries import END_ID, MIX_RECIPE, MIX_WEIGHTS, SEQUENCE_LENGTH
from legwork.scaling.scratch import materialize_result


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts with no letters or no likely language."""
    return filter_by_language_score(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingles, similarity threshold 0.8) and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the weighted mix in training order. Upsampled documents are repeated with the same id."""
    packed_rows = docs.select(pack_row(), "doc_id", "source", "text")
    return unpack_row(
        mix_documents(packed_rows, round_robin_weights(MIX_WEIGHTS), MIX_RECIPE)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per segment with its token ids and their checksum."""
    return pack_documents(docs, SEQUENCE_LENGTH, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
