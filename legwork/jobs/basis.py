"""Track the inputs and options used to build a stored report, so later loads stay consistent with it."""

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from legwork.operators.masters import Masters
from legwork.operators.true_od import ReportOptions
from legwork.paths import StoragePath


class BasisMismatchError(ValueError):
    """Raised when a run's inputs or options differ from those used to build the stored report."""


def _checksum(df: DataFrame) -> Column:
    """Aggregate all rows into a checksum that is independent of row order and storage layout."""
    return F.sum(
        xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20)")
    ).cast("string")


def profile_inputs(
    masters: Masters, **count_only: DataFrame
) -> tuple[dict[str, int], dict[str, str | None]]:
    """Compute all row counts and the master checksums in one job. No columns are read from ``count_only`` tables."""
    stats = [
        df.select(lit(name), count("*"), lit(None)) for name, df in count_only.items()
    ]
    stats += [
        df.select(lit(name), count("*"), _checksum(df))
        for name, df in masters.tables().items()
    ]
    rows = reduce(DataFrame.union, stats).collect()
    return {name: n for name, n, _ in rows}, {
        name: checksum for name, _, checksum in rows if name not in count_only
    }


@dataclass(frozen=True)
class Basis:
    """Master table checksums and report options, keyed by name."""

    parts: dict[str, object]

    @classmethod
    def of(
        cls, checksums: dict[str, str | None], options: ReportOptions, **flags: bool
    ) -> "Basis":
        """Build a run's basis. ``flags`` are the switches that change the output grain from one row per leg row."""
        return cls(
            {
                **checksums,
                **asdict(options),
                **{name: True for name, enabled in flags.items() if enabled},
            }
        )

    def save(self, path: StoragePath) -> None:
        path.write_text(json.dumps(self.parts, indent=1))

    def require_saved_at(self, path: StoragePath) -> None:
        if not path.exists():
            raise BasisMismatchError(
                f"{path} is missing, so it is unknown what the stored report follows"
            )
        saved = json.loads(path.read_text())
        mismatched_keys = sorted(
            name
            for name in saved | self.parts
            if saved.get(name) != self.parts.get(name)
        )
        if mismatched_keys:
            raise BasisMismatchError(
                f"this run differs from the stored report in: {', '.join(mismatched_keys)}"
            )
