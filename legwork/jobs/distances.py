"""Jobs that maintain the distance master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from legwork.jobs.journal import ChangeJournal
from legwork.operators.audits import find_missing_pairs
from legwork.operators.masters import Distances, get_min_distances
from legwork.operators.revisions import is_usable_revision, get_revised_pairs
from legwork.scaling.scratch import materialize
from legwork.sources.schemas import MASTER_PAIR
from legwork.sources.tables import write_table
from legwork.sources.versioned import INITIAL_LABEL, VersionedTable


class DistanceStore:
    """Versioned copy of the master, stored under ``distance_master``, with one current row per directed pair."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.master = VersionedTable(spark, f"{base_dir}/distance_master")
        self.revisions = ChangeJournal(
            spark,
            f"{base_dir}/revisions",
            "revision_id",
            is_usable_revision(),
            MASTER_PAIR,
        )

    def initialize(self, distance_master: DataFrame) -> None:
        """Write the initial snapshot if it does not exist."""
        pairs = get_min_distances(distance_master).withColumn(
            "revision_id", lit(None).cast("long")
        )
        self.master.overwrite(pairs, INITIAL_LABEL)

    def revise(self, revisions: DataFrame, load_id: str) -> None:
        """Upsert a batch of revisions idempotently. A revision older than one already applied has no effect."""
        if not self.master.has(load_id):
            pairs, revision_history = self.revisions.record(revisions, load_id)
            self.master.upsert(
                get_revised_pairs(revision_history), MASTER_PAIR, load_id, pairs
            )
            self.master.keep_reads_cheap()


def fill_distance_gaps(
    legs: DataFrame, distances: Distances, output_dir: str
) -> DataFrame:
    """Fill in distances for booked airport pairs missing from the master, and return the missing pairs.

    Published and ``computed`` distances are written to ``<output_dir>/distance_master``. Pairs with no
    distance because an airport lacks usable coordinates are written to ``<output_dir>/unresolved_pairs``.
    """
    missing_pairs = materialize(find_missing_pairs(legs, distances))
    published = distances.published.pairs.withColumn("computed", lit(False))
    computed = missing_pairs.select(*MASTER_PAIR, "great_circle_km", lit(True))
    write_table(
        published.union(computed).where("distance_in_km IS NOT NULL"),
        f"{output_dir}/distance_master",
    )
    write_table(
        missing_pairs.where("great_circle_km IS NULL").drop("great_circle_km"),
        f"{output_dir}/unresolved_pairs",
    )
    return missing_pairs
