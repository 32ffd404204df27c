"""Persistent change log for a table, recorded per load."""

from pyspark.sql import Column, DataFrame, SparkSession

from legwork.sources.versioned import VersionedTable


class ChangeJournal:
    """Stores valid entries in ``accepted`` and upserts invalid entries by id into ``quarantine``.

    A job that applies a load reads the *full* history of the keys in that load, so its result does not
    depend on how entries were batched, ordered or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        id_column: str,
        is_valid: Column,
        key: list[str],
    ):
        self.accepted = VersionedTable(spark, f"{base_dir}/accepted", cluster_by=key[0])
        self.quarantine = VersionedTable(spark, f"{base_dir}/quarantine")
        self._id_column = id_column
        self._is_usable = is_valid
        self._key = key

    def record(self, entries: DataFrame, load_id: str) -> tuple[DataFrame, DataFrame]:
        """Persist a load and return the affected keys and all accepted entries for those keys."""
        self.quarantine.upsert(
            entries.where(~self._is_usable).distinct(), [self._id_column], load_id
        )
        self.quarantine.keep_few_versions()
        if not self.accepted.has(load_id):
            self.accepted.keep_few_versions()
            self.accepted.append(entries.where(self._is_usable), load_id)
        # Read the keys from the persisted load, which has a known size and is stable across restarts.
        load_entries = self.accepted.written_by(load_id)
        keys = load_entries.select(*self._key)
        is_only_load = all(
            version.label == load_id for version in self.accepted.versions()
        )
        return keys, load_entries if is_only_load else self.accepted.rows_with(keys)
