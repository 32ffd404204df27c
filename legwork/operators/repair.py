"""Normalize leg values that are unambiguous but not in the format the report expects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    nullif,
    try_to_date,
    when,
)

from legwork.functions.dates import parse_flight_date
from legwork.functions.labels import normalize_code
from legwork.scaling.joins import prepare_join_side
from legwork.sources.schemas import ROUTE

# Alternative date formats used by booking systems, e.g. 17/06/2024 and 09NOV23.
FALLBACK_DATE_FORMATS = ("dd/MM/yyyy", "ddMMMyy")


def repair_legs(
    legs: DataFrame,
    location_master: DataFrame,
    date_formats: Sequence[str] = FALLBACK_DATE_FORMATS,
) -> DataFrame:
    """Return all rows with normalized codes and dates, listing the changed columns in ``repaired``.

    Carrier codes are trimmed and uppercased. Airport codes are too, but only if the normalized code is in the location
    master and the original is not. Dates in ``date_formats`` become ``yyyy-MM-dd``. The rest is left for validation.
    """
    airport_counts = prepare_join_side(location_master.groupBy("ap_cd_val").count())
    df, repaired_cols = legs, {}
    for airport_col in ROUTE:
        df = df.withColumn(f"_tidy_{airport_col}", normalize_code(airport_col))
        for column in (airport_col, f"_tidy_{airport_col}"):
            df = df.join(
                airport_counts.toDF(column, f"{column}_listings"), column, "left"
            )
        repaired_cols[airport_col] = expr(
            f"if({airport_col}_listings IS NULL AND _tidy_{airport_col}_listings > 0, _tidy_{airport_col}, {airport_col})"
        )
    repaired_cols["opt_aln_cd"] = normalize_code("opt_aln_cd")
    parsed_date = coalesce(
        parse_flight_date(),
        *(try_to_date("fl_dt", date_format) for date_format in date_formats),
    )
    repaired_cols["fl_dt"] = coalesce(parsed_date.cast("string"), "fl_dt")

    changed_names = concat_ws(
        ",",
        *(
            when(value != col(column), column)
            for column, value in repaired_cols.items()
        ),
    )
    return df.withColumns(
        {**repaired_cols, "repaired": nullif(changed_names, lit(""))}
    ).select(*legs.columns, "repaired")
