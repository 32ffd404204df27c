"""Lookups against the three master tables: airport positions, published distances and exception pairs.

The tables contain duplicate keys, so each is deduplicated before it is joined to the legs, and lookups
preserve the row count. Codes must match exactly, pairs are directed, and null codes never match.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, struct

from legwork.functions.geo import dms_to_degrees, great_circle_km
from legwork.scaling.joins import prepare_join_side
from legwork.sources.schemas import MASTER_PAIR, ROUTE


class ConflictingKeyError(ValueError):
    """Raised when a master table has conflicting values for the same key."""


def decode_coordinates(location_master: DataFrame) -> DataFrame:
    """Add latitude and longitude in decimal degrees, both signed by hemisphere and unsigned."""
    return location_master.withColumns(
        {
            "latitude_decimal": dms_to_degrees("latitude"),
            "longitude_decimal": dms_to_degrees("longitude"),
            "latitude_unsigned": dms_to_degrees("latitude", signed=False),
            "longitude_unsigned": dms_to_degrees("longitude", signed=False),
        }
    )


def airport_positions(location_master: DataFrame, signed: bool = True) -> DataFrame:
    """Return the minimum (latitude, longitude) per airport code, among rows where both coordinates parse."""
    valid_positions = location_master.select(
        "ap_cd_val",
        dms_to_degrees("latitude", signed).alias("latitude_decimal"),
        dms_to_degrees("longitude", signed).alias("longitude_decimal"),
    ).dropna()
    return (
        valid_positions.groupBy("ap_cd_val")
        .agg(
            F.min(struct("latitude_decimal", "longitude_decimal")).alias("position"),
            count("*").alias("usable_rows"),
        )
        .select("ap_cd_val", "position.*", "usable_rows")
    )


def get_min_distances(distance_master: DataFrame) -> DataFrame:
    """Return the minimum distance per directed pair, or null if all of the pair's distances are null."""
    by_pair = distance_master.dropna(subset=MASTER_PAIR).groupBy(*MASTER_PAIR)
    return by_pair.agg(F.min("distance_in_km").alias("distance_in_km"))


def require_one_value_per_key(master: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise :class:`ConflictingKeyError` if rows sharing a key differ. Ignore exact duplicates and rows with nulls."""
    conflict = (
        master.dropna()
        .distinct()
        .groupBy(*key_cols)
        .count()
        .where("count > 1")
        .select(*key_cols)
        .first()
    )
    if conflict:
        raise ConflictingKeyError(f"conflicting master rows for {conflict.asDict()}")


@dataclass(frozen=True)
class Airports:
    """Airport coordinate lookup. With ``signed=False``, all coordinates are treated as north and east."""

    location_master: DataFrame
    signed: bool = True

    @cached_property
    def positions(self) -> DataFrame:
        """The ``code``, ``lat`` and ``lon`` of every airport with valid coordinates."""
        positions = airport_positions(self.location_master, self.signed)
        return positions.drop("usable_rows").toDF("code", "lat", "lon")

    @cached_property
    def _lookup(self) -> DataFrame:
        return prepare_join_side(self.positions)

    def with_position(self, df: DataFrame, code_col: str, prefix: str) -> DataFrame:
        """Add ``<prefix>_lat`` and ``<prefix>_lon`` for the airport in ``code_col``."""
        return df.join(
            self._lookup.toDF(code_col, f"{prefix}_lat", f"{prefix}_lon"),
            code_col,
            "left",
        )

    def with_km(
        self, df: DataFrame, pair_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the great-circle distance between the two airports in ``pair_cols``."""
        coordinate_cols = ("_from_lat", "_from_lon", "_to_lat", "_to_lon")
        with_coordinates = self.with_position(
            self.with_position(df, pair_cols[0], "_from"), pair_cols[1], "_to"
        )
        return with_coordinates.withColumn(
            output_col, great_circle_km(*coordinate_cols)
        ).drop(*coordinate_cols)


@dataclass(frozen=True)
class PublishedDistances:
    """Lookup of the minimum distance per pair in a distance master, including zero and negative values."""

    distance_master: DataFrame

    @cached_property
    def pairs(self) -> DataFrame:
        return get_min_distances(self.distance_master)

    @cached_property
    def _lookup(self) -> DataFrame:
        return prepare_join_side(self.pairs)

    def with_km(
        self, df: DataFrame, pair_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the published distance between the two airports in ``pair_cols``."""
        return df.join(
            self._lookup.toDF(*pair_cols, output_col), list(pair_cols), "left"
        )


@dataclass(frozen=True)
class Distances:
    """Distance lookup that uses the published distance, falling back to great-circle distance and then null."""

    published: PublishedDistances
    airports: Airports

    @classmethod
    def of(
        cls, distance_master: DataFrame, location_master: DataFrame, signed: bool = True
    ) -> "Distances":
        return cls(
            PublishedDistances(distance_master), Airports(location_master, signed)
        )

    def with_km(
        self,
        df: DataFrame,
        pair_cols: Sequence[str],
        output_col: str,
        source_col: str | None = None,
    ) -> DataFrame:
        """Add the distance between the two airports in ``pair_cols``.

        If given, ``source_col`` names an extra column recording the distance source: master, great_circle or none.
        """
        with_distances = self.airports.with_km(
            self.published.with_km(df, pair_cols, "_published"), pair_cols, "_computed"
        )
        new_columns = {output_col: coalesce("_published", "_computed")}
        if source_col:
            new_columns[source_col] = expr(
                "CASE WHEN _published IS NOT NULL THEN 'master'"
                " WHEN _computed IS NOT NULL THEN 'great_circle' ELSE 'none' END"
            )
        return with_distances.withColumns(new_columns).drop("_published", "_computed")


@dataclass(frozen=True)
class ExceptionList:
    """Routes that mark a journey as backtracking, so that it is reported by its end-to-end OD."""

    backtrack_master: DataFrame

    @cached_property
    def routes(self) -> DataFrame:
        """The distinct exception routes, with each route's occurrence count in ``listings``."""
        return (
            self.backtrack_master.dropna()
            .groupBy("orig", "dest")
            .count()
            .toDF(*ROUTE, "listings")
        )

    def with_flag(self, df: DataFrame, output_col: str = "is_break") -> DataFrame:
        """Add a non-null boolean column indicating whether each row's route is on the exception list."""
        route_flags = self.routes.select(*ROUTE, lit(True).alias(output_col))
        return df.join(prepare_join_side(route_flags), ROUTE, "left").fillna(
            {output_col: False}
        )


@dataclass(frozen=True)
class Masters:
    """The three master tables used by the report."""

    distance_master: DataFrame
    location_master: DataFrame
    backtrack_master: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the master DataFrames keyed by table name."""
        return dict(vars(self))

    def distances(self, signed: bool = True) -> Distances:
        return Distances.of(self.distance_master, self.location_master, signed)

    def exceptions(self) -> ExceptionList:
        return ExceptionList(self.backtrack_master)

    def require_no_conflicts(self) -> None:
        require_one_value_per_key(self.distance_master, MASTER_PAIR)
        require_one_value_per_key(self.location_master, ["ap_cd_val"])
