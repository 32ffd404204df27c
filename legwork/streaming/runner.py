"""Streaming job runners with exactly-once writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from legwork.scaling.scratch import scratch_scope
from legwork.session import default_settings
from legwork.sources.versioned import VersionedTable

# Applied unless the session overrides them: keep state on disk in RocksDB and checkpoint only each batch's changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With fallocate enabled, every state partition preallocates megabytes of local disk regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A resumable streaming job that stores its checkpoint and output tables under ``folder``."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        # A query copies the session config on start, so the defaults are only needed during this call.
        with default_settings(self.spark, STATE_STORE_DEFAULTS):
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available input files and return the output table."""
        self.start().awaitTermination()
        return self.read()


def create_append_job(stream_df: DataFrame, job_dir: str, table_name: str) -> StreamJob:
    """Create a job that appends to a Parquet table. The file sink's log exposes only committed batches to readers."""
    spark = stream_df.sparkSession
    path = f"{job_dir}/{table_name}"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        job_dir,
        writer,
        lambda: spark.read.schema(stream_df.schema).parquet(path),
    )


def create_versioned_table_job(
    stream_df: DataFrame,
    job_dir: str,
    table_name: str,
    schema: StructType | str,
    write_batch: Callable[[DataFrame, VersionedTable, str], None],
    output_mode: str = "append",
    cluster_by: str | None = None,
) -> StreamJob:
    """Create a job that updates a versioned table by calling ``write_batch(batch_df, table, label)``.

    A micro-batch replayed after a restart gets the same label, which makes the write idempotent.
    """
    spark = stream_df.sparkSession
    path = f"{job_dir}/{table_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = VersionedTable(batch_df.sparkSession, path, cluster_by)
        label = f"batch-{batch_id}"
        if table.has(label):
            # The table already has this batch, but Spark only commits streaming state if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            with scratch_scope(batch_df.sparkSession):
                write_batch(batch_df, table, label)
        table.keep_few_versions()

    def read_table() -> DataFrame:
        table = VersionedTable(spark, path)
        return table.read() if table.exists() else spark.createDataFrame([], schema)

    return StreamJob(
        spark,
        job_dir,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        read_table,
    )
