"""String labels for legs and airport pairs. A label is null if any of its inputs is null."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, translate, trim


def pair_label(orig: str, dest: str) -> Column:
    """Format an airport pair as ``AAA-BBB``."""
    return concat(orig, lit("-"), dest)


def leg_id() -> Column:
    """Build a ``booking-date-number-carrier`` leg id from the raw source values."""
    dash = lit("-")
    return concat(
        "pnrhash",
        dash,
        "fl_dt",
        dash,
        col("seg_seq_nbr").cast("string"),
        dash,
        "opt_aln_cd",
    )


def stop_label() -> Column:
    """Format a leg's itinerary entry as ``carrier destination``."""
    return concat("opt_aln_cd", lit(" "), "destn_ap_cd")


def normalize_code(column: str) -> Column:
    """Trim surrounding spaces from a code and uppercase its ASCII letters."""
    return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)
