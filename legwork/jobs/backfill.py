"""Backfill or rebuild a range of months in a report partitioned by flight month."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from legwork.functions.dates import parse_flight_date, format_year_month, to_utc_date
from legwork.jobs.report import get_parquet_options
from legwork.operators.journeys import group_into_journeys
from legwork.operators.masters import Masters
from legwork.operators.true_od import (
    REPORT_SCHEMA,
    STANDARD_OPTIONS,
    ReportOptions,
    format_report,
    resolve_true_od_journeys,
)
from legwork.paths import StoragePath
from legwork.scaling.joins import with_keys
from legwork.scaling.scratch import materialize
from legwork.session import default_settings
from legwork.sources.publishing import PARTITIONED, require_layout

logger = logging.getLogger(__name__)

# Partition for legs without a valid date. It sorts after every month, so an open-ended range includes it.
UNDATED_PARTITION = "undated"

# Marks a partition as complete. It is stored in the partition directory, so an overwrite removes it.
COMPLETION_MARKER = "_COMPLETE"

# Prefiltering journeys to a range costs an extra scan, which is only worthwhile below this fraction of all legs.
NARROW_RANGE_FRACTION = 1 / 3

# A task that writes to more partitions than this falls back to sorting its remaining rows by month.
OPEN_FILES_PER_TASK = 64


def _flight_month(date: Column) -> Column:
    return coalesce(format_year_month(date), lit(UNDATED_PARTITION))


def _count_legs_per_month(legs: DataFrame) -> dict[str, int]:
    daily_counts = legs.groupBy("fl_dt").count()
    return dict(
        daily_counts.groupBy(_flight_month(parse_flight_date())).sum("count").collect()
    )


class MonthlyReport:
    """Report stored at ``path``, partitioned by ``flight_month``. Only partitions marked complete are read."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = StoragePath(spark, path)

    def stored_months(self) -> list[str]:
        return sorted(
            name.partition("=")[2] for name in self._path.names("flight_month=*")
        )

    def complete_months(self) -> list[str]:
        return [
            month
            for month in self.stored_months()
            if (self._folder(month) / COMPLETION_MARKER).exists()
        ]

    def build(
        self,
        legs: DataFrame,
        masters: Masters,
        first_month: str | None = None,
        last_month: str | None = None,
        rebuild: bool = False,
        options: ReportOptions = STANDARD_OPTIONS,
    ) -> list[str]:
        """Write the partitions in an inclusive ``yyyy-MM`` range and return the months written.

        Completed months are skipped unless ``rebuild`` is set. A journey that extends beyond the range is
        still evaluated using all its legs.
        """
        for month in filter(None, (first_month, last_month)):
            if not re.fullmatch(
                rf"[0-9]{{4}}-(0[1-9]|1[0-2])|{UNDATED_PARTITION}", month
            ):
                raise ValueError(f"a month must be written as yyyy-MM, not {month!r}")
        require_layout(self._path, PARTITIONED)
        leg_counts = _count_legs_per_month(legs)
        candidates = (
            {*leg_counts, *self.stored_months()}
            if rebuild
            else leg_counts.keys() - self.complete_months()
        )
        months = sorted(
            month
            for month in candidates
            if (first_month or "") <= month <= (last_month or UNDATED_PARTITION)
        )
        logger.info("writing %d months to %s", len(months), self._path)
        if not months:
            return months

        journeys = group_into_journeys(legs)
        if sum(
            leg_counts.get(month, 0) for month in months
        ) < NARROW_RANGE_FRACTION * sum(leg_counts.values()):
            bookings = (
                legs.where(_flight_month(parse_flight_date()).isin(months))
                .select("pnrhash")
                .distinct()
            )
            journeys = journeys.transform(with_keys, materialize(bookings))
        report = format_report(
            resolve_true_od_journeys(journeys, masters, options, itinerary=True),
            options,
        )
        report_with_month = report.withColumn(
            "flight_month", _flight_month(to_utc_date("PNRCreateDate"))
        )
        writer = report_with_month.where(
            col("flight_month").isin(months)
        ).write.partitionBy("flight_month")
        writer = writer.options(
            partitionOverwriteMode="dynamic", **get_parquet_options(journeys)
        )
        # Concurrent writers avoid a shuffle or sort by month, which would move every row's itinerary.
        with default_settings(
            self._spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)},
        ):
            writer.parquet(str(self._path), mode="overwrite")
        for month in months:
            if month not in leg_counts:
                report.limit(0).write.parquet(
                    str(self._folder(month)), mode="overwrite"
                )
            (self._folder(month) / COMPLETION_MARKER).touch()
        return months

    def read(self) -> DataFrame:
        """Read all completed partitions, including the ``flight_month`` column."""
        reader = self._spark.read.schema(f"{REPORT_SCHEMA}, flight_month string")
        partition_paths = [str(self._folder(month)) for month in self.complete_months()]
        return (
            reader.option("basePath", str(self._path)) if partition_paths else reader
        ).parquet(*partition_paths)

    def summary(self) -> DataFrame:
        """Return row, journey and true OD counts and the total distance for each completed month."""
        return (
            self.read()
            .groupBy("flight_month")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("PNR").alias("n_journeys"),
                count_distinct("true_od").alias("n_true_ods"),
                F.sum("true_od_distance").alias("true_od_km"),
            )
        )

    def _folder(self, month: str) -> StoragePath:
        return self._path / f"flight_month={month}"
