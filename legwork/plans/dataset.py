"""Access to a directory of input tables stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from legwork.jobs.report import ReportInputs
from legwork.operators.masters import Airports, Distances, ExceptionList, Masters
from legwork.sources.schemas import (
    BACKTRACK_MASTER,
    DISTANCE_MASTER,
    LEGS,
    LOCATION_MASTER,
    Layout,
)
from legwork.sources.tables import read_file_stream, read_table


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, layout: Layout) -> str:
        return f"{self.folder}/{layout.name}.parquet"

    def read(self, layout: Layout) -> DataFrame:
        return read_table(self.spark, self.path(layout), layout)

    def stream(self, layout: Layout) -> DataFrame:
        return read_file_stream(self.spark, self.path(layout), layout)

    def report_inputs(self) -> ReportInputs:
        return ReportInputs(
            *map(self.path, (LEGS, DISTANCE_MASTER, LOCATION_MASTER, BACKTRACK_MASTER))
        )

    def masters(self) -> Masters:
        return self.report_inputs().read_masters(self.spark)

    def distances(self) -> Distances:
        return Distances.of(self.read(DISTANCE_MASTER), self.read(LOCATION_MASTER))

    def airports(self) -> Airports:
        return Airports(self.read(LOCATION_MASTER))

    def exceptions(self) -> ExceptionList:
        return ExceptionList(self.read(BACKTRACK_MASTER))
