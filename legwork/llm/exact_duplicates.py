"""Incremental exact deduplication of a growing corpus using stateful streaming.

The first stream reads each new file once and logs one *occurrence* per row: its id, its text digest and its
*locator* (file path and row index). The second stream aggregates the occurrences by digest. Its state is stored in
RocksDB and never expires. For each digest, the state holds the id and locator of the first occurrence, the id of the
row to keep and the row count, but no text. When a digest repeats, the full texts are fetched by locator and compared,
so a hash collision never merges different texts.

Only built-in functions are used. Occurrences are partially aggregated before the shuffle, so even a text that makes
up a third of the corpus reaches its state partition only once per input task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    sha2,
    struct,
    xxhash64,
)

from legwork.llm.corpus import (
    ROW_COLUMN,
    doc_id,
    lower_ascii,
    unpack_row,
    pack_row,
    text_or_empty,
)
from legwork.scaling.joins import (
    join_group_values,
    prepare_join_side,
    with_keys,
    null_safe_anti_join,
)
from legwork.scaling.ranking import greatest_row
from legwork.scaling.scratch import materialize, materialize_result, create_scratch_dir
from legwork.session import default_settings
from legwork.sources.schemas import Layout
from legwork.sources.tables import read_file_stream
from legwork.sources.versioned import VersionedTable
from legwork.streaming.runner import (
    StreamJob,
    create_append_job,
    create_versioned_table_job,
)

TEXTS_LAYOUT = Layout("documents", {"doc_id": "bigint", "text": "string"})
OCCURRENCES_LAYOUT = Layout(
    "sightings",
    {"doc_id": "bigint", "digest": "string", "file": "string", "row_index": "bigint"},
)
ROW_LOCATOR_COLUMNS = ["file", "row_index"]
UNLIMITED_FILES = 2**31 - 1

# Each row with its digest's state after its micro-batch. ``other_text`` holds the row's text only if it differs from
# the first occurrence (a hash collision).
DEDUP_RESULT_SCHEMA = (
    "doc_id bigint, digest string, keep_id bigint, group_size bigint, other_text string"
)


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def _normalized_text() -> Column:
    return lower_ascii(text_or_empty())


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Deduplicates the Parquet files arriving at ``source``, storing state under ``folder``.

    Source files must not be moved or deleted. Texts are compared after ASCII lowercasing, with null treated as empty.
    The row with the largest id in each duplicate group is kept. A repeated row counts as another member of its group,
    and a row with a null id is kept only if every id in its group is null.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256
    files_per_batch: int = 1000

    def catch_up(self) -> DataFrame:
        """Process the files added since the last call, even across restarts, and return results for all rows so far.

        Each result row has ``doc_id``, ``digest``, ``keep_id`` (the id kept for its group) and ``group_size``.
        """
        self.sighting_job().catch_up()
        return _resolve_duplicate_groups(self.state_job().catch_up())

    def sighting_job(self) -> StreamJob:
        docs = read_file_stream(
            self.spark, self.source, TEXTS_LAYOUT, self.files_per_batch
        )
        occurrences = docs.select(
            "doc_id",
            self.digest(_normalized_text()),
            "_metadata.file_path",
            "_metadata.row_index",
        )
        return create_append_job(
            occurrences.toDF(*OCCURRENCES_LAYOUT.columns),
            f"{self.folder}/intake",
            OCCURRENCES_LAYOUT.name,
        )

    def state_job(self) -> StreamJob:
        occurrences_path = f"{self.folder}/intake/{OCCURRENCES_LAYOUT.name}"
        occurrences = read_file_stream(
            self.spark, occurrences_path, OCCURRENCES_LAYOUT, self.files_per_batch
        )
        # The timestamp is fixed per micro-batch, even on replay, so later batches never replace a first occurrence.
        timestamped = occurrences.withColumn("seen", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.min(struct("seen", *ROW_LOCATOR_COLUMNS, "doc_id")).alias("original"),
            F.max("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
        )
        updates = state.unionByName(occurrences, allowMissingColumns=True)
        return create_versioned_table_job(
            updates,
            self.folder,
            "verdicts",
            DEDUP_RESULT_SCHEMA,
            self._judge,
            output_mode="update",
        )

    def _judge(
        self, updates: DataFrame, results_table: VersionedTable, label: str
    ) -> None:
        # AQE is disabled in a stateful stream's own session, but the join needs it to split skewed digests.
        updates = materialize(updates, self.spark)
        occurrences = updates.where("original IS NULL").select(
            *OCCURRENCES_LAYOUT.columns
        )
        state = updates.where("original IS NOT NULL").select(
            "digest", "original", "keep_id", "group_size"
        )
        rows = materialize(
            occurrences.join(prepare_join_side(state.drop("original")), "digest")
        )
        candidates = rows.where("group_size > 1").select(
            *ROW_LOCATOR_COLUMNS, lit(False).alias("is_original")
        )
        originals = state.where("group_size > 1").select(
            "original.file", "original.row_index", lit(True)
        )
        verified = self._with_other_texts(
            rows, materialize(candidates.union(originals))
        )
        results_table.append(
            verified.select("doc_id", "digest", "keep_id", "group_size", "other_text"),
            label,
        )

    def _fetch(self, locators: DataFrame, files: list[str]) -> DataFrame:
        """Fetch the ``text`` and ``digest`` for each locator, reading only ``files``, which must cover all locators."""
        source_df = locators.sparkSession.read.schema(TEXTS_LAYOUT.ddl).parquet(
            self.source
        )
        source_df = source_df.where(col("_metadata.file_path").isin(files))
        texts = source_df.selectExpr(
            "_metadata.file_path AS file", "_metadata.row_index", "text"
        )
        # Join on a path hash. The join is sized by stored bytes, and paths compress well but would bloat a broadcast.
        texts, locators = (
            df.withColumn("file_id", xxhash64("file")) for df in (texts, locators)
        )
        fetched = texts.join(
            prepare_join_side(locators.drop("file"), no_larger_than=locators),
            ["file_id", "row_index"],
        )
        return fetched.withColumn("text", _normalized_text()).withColumn(
            "digest", self.digest(col("text"))
        )

    def _with_other_texts(self, rows: DataFrame, locators: DataFrame) -> DataFrame:
        """Fetch the texts at ``locators`` and set ``other_text`` on rows that differ from their digest's first text."""
        # Safe to collect: at most one entry per source file, like the file listing Spark already holds.
        row_counts_by_file = dict(locators.groupBy("file").count().collect())
        fetched = self._fetch(locators, list(row_counts_by_file))
        variants = fetched.groupBy("digest", "text").agg(
            F.max("is_original").alias("same"), count("*").alias("n")
        )
        variants = materialize(
            variants.selectExpr("digest", "if(same, null, text) AS text", "n")
        )
        num_fetched, num_collisions = variants.selectExpr(
            "coalesce(sum(n), 0)", "count(text)"
        ).first()
        if num_fetched != sum(row_counts_by_file.values()):
            raise FileNotFoundError(
                f"rows that were read from {self.source} are no longer there"
            )
        if not num_collisions:
            return rows.withColumn("other_text", lit(None).cast("string"))
        collisions = with_keys(fetched, variants.dropna().select("digest", "text"))
        return join_group_values(
            rows,
            collisions.select(*ROW_LOCATOR_COLUMNS, col("text").alias("other_text")),
            ROW_LOCATOR_COLUMNS,
        )


def _resolve_duplicate_groups(results: DataFrame) -> DataFrame:
    """Join each row to the latest state of its digest. Rows with colliding digests are regrouped by text."""
    latest_state = results.groupBy("digest").agg(
        F.max("other_text"), F.max("keep_id"), F.max("group_size")
    )
    collision_free = latest_state.toDF(
        "digest", "other_text", "keep_id", "group_size"
    ).where("other_text IS NULL")
    collisions = with_keys(
        results, results.where("other_text IS NOT NULL").select("digest")
    )
    by_text = collisions.groupBy("digest", "other_text").agg(
        F.max("doc_id"), count("*")
    )
    rows = join_group_values(
        results.select("doc_id", "digest", "other_text"),
        collision_free.union(by_text),
        ["digest", "other_text"],
    )
    return rows.drop("other_text")


def _run_single_batch(spark: SparkSession, source: str) -> DataFrame:
    """Process all files in one micro-batch. No batch follows, so executors unload the state store on commit."""
    with default_settings(
        spark, {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
    ):
        return StreamingDeduplicator(
            spark, source, create_scratch_dir(spark), files_per_batch=UNLIMITED_FILES
        ).catch_up()


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Run :class:`StreamingDeduplicator` once over stored documents without retaining its state."""
    return materialize_result(spark, lambda: _run_single_batch(spark, source))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per duplicate group, as defined by :class:`StreamingDeduplicator`.

    The stream needs a file source, so the texts are staged in scratch storage while it runs.
    """
    spark = docs.sparkSession

    def stage_and_find_duplicates() -> DataFrame:
        staging_path = f"{create_scratch_dir(spark)}/documents"
        docs.select(doc_id(), text_or_empty()).write.parquet(staging_path)
        return _run_single_batch(spark, staging_path)

    results = materialize_result(spark, stage_and_find_duplicates).withColumn(
        "stays", expr("doc_id <=> keep_id")
    )
    by_id = results.groupBy("doc_id").agg(
        bool_and("stays").alias("stays"), (count("*") > 1).alias("is_shared")
    )
    flagged_ids = materialize(
        by_id.where("is_shared OR NOT stays").select("doc_id", "is_shared")
    )
    rows = docs.select(pack_row(), doc_id(), _normalized_text().alias("text"))
    deduplicated = null_safe_anti_join(
        rows, flagged_ids.select("doc_id"), ["doc_id"]
    ).select(ROW_COLUMN)

    shared_ids = flagged_ids.where("is_shared").select("doc_id")
    if not shared_ids.isEmpty():
        # A non-unique id cannot identify the row to keep, so match on both id and digest.
        keep_keys = with_keys(results.where("stays"), shared_ids).select(
            "doc_id", "digest"
        )
        shared_id_rows = with_keys(rows, shared_ids).withColumn(
            "digest", sha256(col("text"))
        )
        tied_rows = with_keys(shared_id_rows, materialize(keep_keys)).withColumn(
            "content", col(ROW_COLUMN).cast("string")
        )
        deduplicated = deduplicated.union(
            greatest_row(tied_rows, ["text"], ["content"]).select(ROW_COLUMN)
        )
    return unpack_row(deduplicated)
