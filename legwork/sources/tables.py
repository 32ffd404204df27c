"""Batch and streaming reads of input tables, and full-table overwrites."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
)

from legwork.paths import StoragePath
from legwork.sources.publishing import PLAIN, replacing, require_layout
from legwork.sources.schemas import SEGMENT_FEED, Layout
from legwork.sources.versioned import VersionedTable

# Read and write options for formats that do not store column types.
TEXT_FORMATS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"mode": "FAILFAST", "ignoreNullFields": "false"},
}

# Formats stored as plain directories of files. Others, such as Delta, provide their own atomic overwrite.
FILE_FORMATS = ("parquet", "orc", "avro", *TEXT_FORMATS)


def read_table(
    spark: SparkSession, path: str, layout: Layout, table_format: str = "parquet"
) -> DataFrame:
    """Read a table and conform it to the schema in ``layout``.

    ``table_format`` is any format that the session can load. A :class:`VersionedTable`, as written by the merge
    and ingest jobs, is detected automatically.
    """
    versioned_table = VersionedTable(spark, path)
    if versioned_table.exists():
        return layout.conform(versioned_table.read())
    reader = spark.read.format(table_format).options(
        **TEXT_FORMATS.get(table_format, {})
    )
    df = reader.load(path)
    if table_format in TEXT_FORMATS:
        # Column names come from the files, and the types of required columns come from the layout.
        ddl_fields = (
            f"`{name}` {layout.types.get(name.lower(), 'string')}"
            for name in df.columns
        )
        df = reader.schema(", ".join(ddl_fields) or layout.ddl).load(path)
    return layout.conform(df)


def write_table(
    df: DataFrame,
    path: str,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. A failed write leaves the old table intact."""
    options = {**TEXT_FORMATS.get(table_format, {}), **(options or {})}
    writer = df.write.format(table_format).options(**options)
    target = StoragePath(df.sparkSession, path)
    if table_format in FILE_FORMATS:
        require_layout(target, PLAIN)
        with replacing(target) as staging_path:
            writer.save(staging_path)
    else:
        writer.save(path, mode="overwrite")
    reader = df.sparkSession.read.format(table_format).options(**options)
    if table_format == "parquet" or table_format in TEXT_FORMATS:
        reader = reader.schema(df.schema)
    return reader.load(path)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text feed files as one row per line, with ``file_name`` and a ``line_id`` that increases within each file.

    ``file_name`` is the full path, because dated directories often reuse file names. Large files are read in
    blocks, and each block is numbered independently, starting from its byte offset. For a single-block file the
    ID is therefore the line number.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "value",
        monotonically_increasing_id().alias("place"),
    )
    block_line_number = row_number().over(
        Window.partitionBy("file_path", "file_block_start").orderBy("place")
    )
    return lines.select(
        col("file_block_start") + block_line_number, "file_path", "value"
    ).toDF(*SEGMENT_FEED.columns)


def read_file_stream(
    spark: SparkSession, path: str, layout: Layout, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, at most ``files_per_batch`` per micro-batch.

    With an explicit schema, a missing column is read as null. The stream therefore fails, before committing any of
    the batch, if a file has a null in one of the layout's ``never_null`` columns.
    """
    if StoragePath(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    stream_df = (
        spark.readStream.schema(layout.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )

    def require_not_null(column: str) -> Column:
        error_message = concat(
            lit(f"{layout.name}: column {column} is missing or null in "),
            "_metadata.file_path",
        )
        return coalesce(column, raise_error(error_message))

    return stream_df.withColumns(
        {column: require_not_null(column) for column in layout.never_null}
    )
