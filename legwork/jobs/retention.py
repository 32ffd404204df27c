"""Atomically purge bookings past their retention date from the legs, change log and report tables."""

import datetime as dt
import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from legwork.functions.dates import parse_flight_date, format_year_month, to_utc_date
from legwork.jobs.editions import VersionedTableStore
from legwork.jobs.report import write_report
from legwork.operators.masters import Masters
from legwork.scaling.scratch import COMPRESSION_OPTIONS, materialize, materialize_result
from legwork.scaling.sieves import split_by_keys
from legwork.sources.schemas import LEGS, SEGMENT_CHANGES
from legwork.sources.versioned import LONG_TEXT_OPTIONS

logger = logging.getLogger(__name__)

REPORT_TABLE_NAME = "true_od_report"

# Booking key column of each stored table.
BOOKING_COLUMNS = {
    LEGS.name: "pnrhash",
    SEGMENT_CHANGES.name: "pnrhash",
    REPORT_TABLE_NAME: "PNR",
}

# Table of deletion counts, stored alongside the purged tables. It contains no booking identifiers.
ERASED = "erased"
TABLE_MONTH_KEY = ["table_name", "flight_month"]


def find_expired_bookings(
    segments: DataFrame, changes: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return the ``pnrhash`` of each booking whose flight, delivery and change dates are all before ``cutoff``.

    Changes of any type are considered. A booking with no valid date never expires.
    """
    activity_dates = [
        df.select(
            "pnrhash",
            greatest(parse_flight_date(), to_utc_date(timestamp_col)).alias("day"),
        )
        for df, timestamp_col in ((segments, "rec_ts"), (changes, "change_ts"))
    ]
    last_activity = (
        DataFrame.union(*activity_dates)
        .groupBy("pnrhash")
        .agg(F.max("day").alias("last_day"))
    )
    return last_activity.where(col("last_day") < cutoff).select("pnrhash")


class BookingArchive:
    """Stores copies of the legs, change log and report tables, and purges entire bookings from them."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.editions = VersionedTableStore(spark, base_path)

    def initialize(
        self, segments: DataFrame, changes: DataFrame, masters: Masters
    ) -> None:
        """Write the initial snapshot if none exists. The input tables are not modified."""
        if not self.editions.exists():
            with self.editions.publishing() as version_dir:
                segments.write.options(**COMPRESSION_OPTIONS).parquet(
                    str(version_dir / LEGS.name)
                )
                changes.write.options(**COMPRESSION_OPTIONS).parquet(
                    str(version_dir / SEGMENT_CHANGES.name)
                )
                write_report(
                    LEGS.conform(segments),
                    masters,
                    str(version_dir / REPORT_TABLE_NAME),
                )

    def tables(self) -> dict[str, DataFrame]:
        version_dir = self.editions.current()
        return {
            name: self.spark.read.parquet(str(version_dir / name))
            for name in BOOKING_COLUMNS
        }

    def purge(self, cutoff: dt.date) -> DataFrame:
        """Delete expired bookings and return counts of deleted and retained rows and bookings by table and month.

        Bookings from :func:`find_expired_bookings` are deleted from all three tables atomically. The tables are
        unchanged until the commit, so a restart finds the same bookings. Old files are removed if this instance wrote
        them. Files from earlier runs are logged and listed by ``editions.obsolete_folders()``, and the purge is not
        complete until their owner removes them.
        """
        deleted_counts = materialize_result(self.spark, lambda: self._erase(cutoff))
        self.editions.discard_own()
        for obsolete_dir in self.editions.obsolete_folders():
            logger.warning(
                "%s may hold erased bookings; remove it to complete the purge",
                obsolete_dir,
            )
        summary = deleted_counts.join(
            _count_by_month(self.tables(), "kept"), TABLE_MONTH_KEY, "full"
        ).fillna(0)
        return materialize(
            summary.select(
                *TABLE_MONTH_KEY,
                "rows_erased",
                "rows_kept",
                "bookings_erased",
                "bookings_kept",
            )
        )

    def _erase(self, cutoff: dt.date) -> DataFrame:
        tables = self.tables()
        expired = find_expired_bookings(
            tables[LEGS.name], tables[SEGMENT_CHANGES.name], cutoff
        )
        expired = materialize(expired, options=COMPRESSION_OPTIONS)
        if expired.isEmpty():
            logger.info("no booking ends before %s", cutoff)
            return _count_by_month(
                {name: df.limit(0) for name, df in tables.items()}, ERASED
            )
        splits = {
            name: split_by_keys(tables[name], expired.toDF(key))
            for name, key in BOOKING_COLUMNS.items()
        }
        rows_to_delete = {name: split.matched for name, split in splits.items()}
        with self.editions.publishing() as version_dir:
            _count_by_month(rows_to_delete, ERASED).write.parquet(
                str(version_dir / ERASED)
            )
            for name, split in splits.items():
                writer = split.others.write.options(
                    **(
                        LONG_TEXT_OPTIONS
                        if name == REPORT_TABLE_NAME
                        else COMPRESSION_OPTIONS
                    )
                )
                writer.parquet(str(version_dir / name))
        logger.info(
            "the bookings that end before %s are erased; the tables are now at %s",
            cutoff,
            version_dir,
        )
        return self.editions.read(ERASED)


def _count_by_month(tables: Mapping[str, DataFrame], suffix: str) -> DataFrame:
    def select_booking_months(name: str) -> DataFrame:
        month = format_year_month(
            to_utc_date("PNRCreateDate")
            if name == REPORT_TABLE_NAME
            else parse_flight_date()
        )
        df = tables[name].select(
            lit(name), coalesce(month, lit("undated")), BOOKING_COLUMNS[name]
        )
        return df.toDF(*TABLE_MONTH_KEY, "booking")

    by_booking = (
        reduce(DataFrame.union, map(select_booking_months, tables))
        .groupBy(*TABLE_MONTH_KEY, "booking")
        .count()
    )
    return by_booking.groupBy(*TABLE_MONTH_KEY).agg(
        F.sum("count").alias(f"rows_{suffix}"), count("*").alias(f"bookings_{suffix}")
    )
