"""Input table schemas and schema validation."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

# Source types accepted for each declared type, because they can be cast to it safely.
COMPATIBLE_TYPES = {
    "string": ("date",),
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float", "decimal"),
    "timestamp": ("timestamp_ntz",),
}


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


def _cast_expr(column: str, source_type: str, target_type: str) -> str:
    if source_type == "timestamp_ntz":
        # Timestamps without a time zone are UTC, but a plain cast would use the session time zone.
        return f"CAST(CAST(`{column}` AS string) || 'Z' AS timestamp)"
    return f"CAST(`{column}` AS {target_type})"


@dataclass(frozen=True)
class Layout:
    """A table's expected schema: its name, required columns and their SQL types."""

    name: str
    types: dict[str, str]
    never_null: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def plus(self, **types: str) -> "Layout":
        return replace(self, types={**self.types, **types})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the schema's columns, or raise :class:`SchemaError` listing every mismatch.

        Column names are matched case-insensitively, and extra columns are dropped.
        """
        source_fields = {
            name.lower(): (name, sql_type.partition("(")[0])
            for name, sql_type in df.dtypes
        }
        errors, select_exprs = [], []
        for column, target_type in self.types.items():
            name, source_type = source_fields.get(column, (None, None))
            if name is None:
                errors.append(f"column {column} is missing")
            elif source_type != target_type and source_type not in COMPATIBLE_TYPES.get(
                target_type, ()
            ):
                errors.append(f"column {column} is {source_type}, not {target_type}")
            else:
                select_exprs.append(
                    f"{_cast_expr(name, source_type, target_type)} AS {column}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.selectExpr(*select_exprs)


LEG_KEY = ["pnrhash", "seg_seq_nbr"]
ROUTE = ["orig_ap_cd", "destn_ap_cd"]
LEG_VALUES = [*ROUTE, "opt_aln_cd", "fl_dt"]
MASTER_PAIR = ["airport_origin_code", "airport_destination_code"]

LEGS = Layout(
    "pnr_segments",
    {
        "pnrhash": "string",
        "seg_seq_nbr": "int",
        "orig_ap_cd": "string",
        "destn_ap_cd": "string",
        "opt_aln_cd": "string",
        "fl_dt": "string",
    },
    never_null=tuple(LEG_KEY),
)
DELIVERIES = LEGS.plus(rec_ts="timestamp")
SEGMENTS = DELIVERIES.plus(remarks="string")

DISTANCE_MASTER = Layout(
    "distance_master",
    {
        "airport_origin_code": "string",
        "airport_destination_code": "string",
        "distance_in_km": "double",
    },
)
DISTANCE_REVISIONS = Layout(
    "distance_revisions",
    {"revision_id": "bigint", **DISTANCE_MASTER.types, "valid_from": "date"},
)

LOCATION_MASTER = Layout(
    "location_master",
    {"ap_cd_val": "string", "latitude": "string", "longitude": "string"},
)
LOCATION_AREAS = Layout(
    "location_master",
    {"ap_cd_val": "string", "country_cd": "string", "region_cd": "string"},
)

BACKTRACK_MASTER = Layout("backtrack_master", {"orig": "string", "dest": "string"})

SEGMENT_CHANGES = Layout(
    "segment_changes",
    {
        "change_id": "bigint",
        "change_ts": "timestamp",
        "change_type": "string",
        **LEGS.types,
    },
    never_null=("change_id", "change_ts", *LEG_KEY),
)
SEGMENT_FEED = Layout(
    "segment_feed", {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
)
