"""A versioned Parquet table with incremental, idempotent commits.

Each version is written to its own directory and is committed only once its marker file exists::

    <path>/000000002.upsert.5d41402a/rows/             the new rows
    <path>/000000002.upsert.5d41402a/keys/             the keys whose earlier rows they replace
    <path>/_versions/000000002.upsert.5d41402a.load-7  the commit marker, which includes the load's label

An interrupted job therefore leaves the previous version readable, write cost is proportional to the size of the
change, and files are never modified or deleted. Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright

from legwork.paths import StoragePath
from legwork.scaling.joins import fits_broadcast
from legwork.scaling.limits import CHANGES_PER_SNAPSHOT
from legwork.scaling.scratch import COMPRESSION_OPTIONS
from legwork.scaling.sieves import fits_bloom_filter, split_by_keys
from legwork.session import default_settings
from legwork.sources.publishing import VERSIONED, require_layout

SNAPSHOT = "snapshot"
APPEND = "append"
UPSERT = "upsert"

# The commit label for a table's initial load.
INITIAL_LABEL = "(initial)"

# Keeps even an oversized booking's itinerary dictionary-encoded, so it is stored once per row group, not per row.
LONG_TEXT_OPTIONS = {
    **COMPRESSION_OPTIONS,
    "parquet.dictionary.page.size": str(128 * 1024 * 1024),
}

# A clustered table is distributed across files in 2 ** BUCKET_BITS hash ranges and sorted by the hash. Pages are
# kept small because a lookup reads one per key.
BUCKET_BITS = 16
CLUSTERED_OPTIONS = {"parquet.page.row.count.limit": "1000"}

# A lookup reads a page from every file regardless of row distribution, so the initial load skips the shuffle. It is
# read in partitions small enough to sort in memory, and each becomes a file.
INITIAL_LOAD_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

# Key limits for predicate pushdown. Parquet skips pages by individual value only for short IN lists.
MOST_PUSHED_KEYS, KEYS_PER_LIST = 1000, 10

_VERSION, _HASH = "_version", "_key_hash"


@dataclass(frozen=True)
class Version:
    """A committed version. Its ``label`` identifies the load or batch that wrote it.

    It covers versions ``since`` through ``number``, a range that spans several versions after a compaction.
    """

    number: int
    since: int
    kind: str
    attempt: str
    label: str

    @classmethod
    def parse(cls, marker_name: str) -> "Version":
        number, kind, attempt, label = marker_name.split(".", 3)
        kind, _, since = kind.partition("-")
        return cls(
            int(number),
            0 if kind == SNAPSHOT else int(since or number),
            kind,
            attempt,
            unquote(label),
        )

    @property
    def folder(self) -> str:
        since_suffix = f"-{self.since}" if 0 < self.since < self.number else ""
        return f"{self.number:09d}.{self.kind}{since_suffix}.{self.attempt}"

    @property
    def name(self) -> str:
        return f"{self.folder}.{quote(self.label, safe='')}"


class VersionedTable:
    """A table with idempotent writes: each takes a label and is skipped if that label is already committed.

    With ``cluster_by``, rows are clustered so that :meth:`rows_with` can look up that column without a full scan.
    """

    def __init__(self, spark: SparkSession, path: str, cluster_by: str | None = None):
        self._spark = spark
        self._path = StoragePath(spark, path)
        self._markers = self._path / "_versions"
        self._cluster_by = cluster_by

    def versions(self) -> Iterator[Version]:
        """Return the committed versions, newest first."""
        return map(Version.parse, self._markers.names())

    def exists(self) -> bool:
        return any(self.versions())

    def has(self, label: str) -> bool:
        return self._find(label) is not None

    def overwrite(
        self, df: DataFrame, label: str, options: Mapping[str, str] | None = None
    ) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(label, df, since=0, options=options)

    def append(self, df: DataFrame, label: str) -> None:
        self._commit(label, df)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        label: str,
        keys: DataFrame | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Insert ``df``, replacing all existing rows that match on ``key_cols``.

        To also delete rows, pass every affected key in ``keys``; keys with no new rows are deleted.
        """
        self._commit(label, df, key_cols, keys, options=options)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit. Later commits do not affect the returned DataFrame."""
        live_versions = self._live()
        if not live_versions:
            raise FileNotFoundError(f"no table has been written at {self._path}")
        return self._assemble(live_versions).drop(_HASH)

    def rows_with(self, keys: DataFrame, before: str | None = None) -> DataFrame | None:
        """Return the rows that match any row of ``keys``, or None if the table does not exist yet.

        Pass a commit label as ``before`` to query the table as it was just before that commit.
        """
        live_versions = self._live(self._find(before).number if before else math.inf)
        return (
            split_by_keys(
                self._assemble(live_versions, self._may_hold(keys)).drop(_HASH), keys
            ).matched
            if live_versions
            else None
        )

    def written_by(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        return self._load([self._find(label)], "rows").drop(_VERSION, _HASH)

    def compact(self) -> None:
        """Compact the latest snapshot and all later versions into a new snapshot."""
        self._fold(self._live())

    def keep_few_versions(self) -> None:
        """Run size-tiered compaction on the most recent versions once there are too many.

        A large version is rewritten only when the later versions add up to half its size. Each row is therefore
        rewritten a logarithmic number of times, however long a stream runs.
        """
        live_versions = self._live()
        if len(live_versions) > CHANGES_PER_SNAPSHOT.of(self._spark):
            sizes = [(self._path / version.folder).size() for version in live_versions]
            eligible_counts = [
                count
                for count in range(2, len(live_versions) + 1)
                if sizes[count - 1] <= 2 * sum(sizes[: count - 1])
            ]
            self._fold(live_versions[: max(eligible_counts, default=0)])

    def keep_reads_cheap(self) -> None:
        """Fully compact once replaced keys fit neither a broadcast nor a Bloom filter, as reads would then shuffle."""
        keys = self._replaced_keys(self._live())
        if keys is None or fits_broadcast(keys) or fits_bloom_filter(keys):
            self.keep_few_versions()
        else:
            self.compact()

    def obsolete_folders(self) -> list[str]:
        """List directories that the current table does not reference: superseded versions and aborted writes."""
        live_versions = self._live()
        if not live_versions:
            return []
        candidate_dirs = {
            name
            for name in self._path.names("[0-9]*")
            if int(name.partition(".")[0]) <= live_versions[0].number
        }
        return [
            str(self._path / name)
            for name in sorted(
                candidate_dirs - {version.folder for version in live_versions}
            )
        ]

    def _find(self, label: str) -> Version | None:
        candidates = map(
            Version.parse, self._markers.names(f"*.{quote(label, safe='')}")
        )
        return next((version for version in candidates if version.label == label), None)

    def _live(self, before: float = math.inf) -> list[Version]:
        """Return the versions that make up the table, from the newest back to the latest snapshot."""
        live_versions = []
        for version in self.versions():
            if version.number < before:
                live_versions.append(version)
                before = version.since
                if version.kind == SNAPSHOT:
                    break
        return live_versions

    def _may_hold(self, keys: DataFrame) -> Column | None:
        """Build a pushdown filter to skip Parquet files and pages. Return None if unclustered or over the key limit."""
        if self._cluster_by is None:
            return None
        hashes = [
            str(row[0])
            for row in keys.select(F.hash(self._cluster_by))
            .distinct()
            .take(MOST_PUSHED_KEYS + 1)
        ]
        in_lists = (
            ", ".join(hashes[start : start + KEYS_PER_LIST])
            for start in range(0, len(hashes), KEYS_PER_LIST)
        )
        # Rows written without clustering have no hash.
        predicates = [
            f"{_HASH} IS NULL",
            *(f"{_HASH} IN ({values})" for values in in_lists),
        ]
        return (
            expr(" OR ".join(predicates)) if len(hashes) <= MOST_PUSHED_KEYS else None
        )

    def _assemble(
        self, versions: Sequence[Version], pushdown_filter: Column | None = None
    ) -> DataFrame:
        df = self._load(versions, "rows")
        keys = self._replaced_keys(versions)
        if pushdown_filter is not None and _HASH in df.columns:
            df = df.where(pushdown_filter)
        if keys is not None:
            predates_last_upsert = col(_VERSION) < max(
                version.number for version in versions if version.kind == UPSERT
            )
            df = split_by_keys(
                df.where(predates_last_upsert), keys, _VERSION
            ).others.union(df.where(~predates_last_upsert))
        return df.drop(_VERSION)

    def _replaced_keys(self, versions: Sequence[Version]) -> DataFrame | None:
        upserts = [version for version in versions if version.kind == UPSERT]
        return self._load(upserts, "keys") if upserts else None

    def _load(self, versions: Sequence[Version], subdir: str) -> DataFrame:
        return self._spark.read.parquet(
            *(str(self._path / version.folder / subdir) for version in versions)
        )

    def _fold(self, versions: Sequence[Version]) -> None:
        if len(versions) > 1:
            label = f"(compaction {versions[0].number})"
            keys = self._replaced_keys(versions)
            key_cols = () if keys is None else keys.drop(_VERSION).columns
            self._commit(
                label,
                self._assemble(versions),
                key_cols,
                keys,
                versions[-1].since,
                LONG_TEXT_OPTIONS,
            )

    def _commit(
        self,
        label: str,
        df: DataFrame,
        key_cols: Sequence[str] = (),
        keys: DataFrame | None = None,
        since: int | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        if self.has(label):
            return
        latest_version = next(self.versions(), None)
        if latest_version is None:
            require_layout(self._path, VERSIONED)
        number = latest_version.number + 1 if latest_version else 0
        since = number if since is None else since
        kind = SNAPSHOT if since == 0 else UPSERT if key_cols else APPEND
        version = Version(number, since, kind, uuid.uuid4().hex[:8], label)
        if self._cluster_by:
            df = df.withColumn(_HASH, F.hash(self._cluster_by))
        self._write(df, version, "rows", options or {})
        if kind == UPSERT:
            keys = self._load([version], "rows") if keys is None else keys
            self._write(keys.select(*key_cols), version, "keys", {})
        (self._markers / version.name).touch()

    def _write(
        self, df: DataFrame, version: Version, subdir: str, options: Mapping[str, str]
    ) -> None:
        settings = {}
        if _HASH in df.columns:
            if version.label == INITIAL_LABEL:
                settings = INITIAL_LOAD_SETTINGS
            else:
                df = df.withColumn("_bucket", shiftright(_HASH, 32 - BUCKET_BITS)).hint(
                    "rebalance", "_bucket"
                )
            df = df.drop("_bucket").sortWithinPartitions(_HASH)
            options = {**CLUSTERED_OPTIONS, **options}
        writer = df.withColumn(_VERSION, lit(version.number)).write.options(
            **{**COMPRESSION_OPTIONS, **options}
        )
        with default_settings(df.sparkSession, settings):
            writer.parquet(str(self._path / version.folder / subdir))
