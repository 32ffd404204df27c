"""Parse raw CSV feed lines and validate them against the six-column leg schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_count, regexp_replace, split, when

from legwork.sources.schemas import LEGS

HEADER = ",".join(LEGS.columns)
ACCEPTED_STATUS = "ok"

# Six fields: the first is non-empty, and the second has at most nine digits so that it fits in an int.
ACCEPTED_PATTERN = r"\A[^,]+,[0-9]{1,9}(?:,[^,]*){4}\z"

# Empty and header lines, with or without a carriage return.
SKIPPED_LINES = ["", "\r", HEADER, f"{HEADER}\r"]


def validate_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a ``status``, with the six parsed leg columns if it is valid and the raw text otherwise.

    The feed has no quoting or padding, so fields are exactly the text between commas, and empty fields become
    null. Only the structure is checked here; invalid dates and unknown codes are left to downstream validation.
    Null, empty and header lines are skipped rather than rejected.
    """
    line = col("raw_line")
    status = (
        when(line.rlike(ACCEPTED_PATTERN), ACCEPTED_STATUS)
        .when(regexp_count(line, lit(",")) != len(LEGS.columns) - 1, "field_count")
        .when(line.startswith(","), "no_booking")
        .otherwise("bad_sequence")
    )
    fields = when(
        col("status") == ACCEPTED_STATUS, split(regexp_replace(line, r"\r\z", ""), ",")
    )
    casts = [
        f"CAST(nullif(fields[{index}], '') AS {sql_type}) AS {column}"
        for index, (column, sql_type) in enumerate(LEGS.types.items())
    ]
    parsed = (
        lines.where(~line.isin(SKIPPED_LINES))
        .withColumn("status", status)
        .withColumn("fields", fields)
    )
    return parsed.selectExpr(
        "line_id",
        "file_name",
        "status",
        *casts,
        "if(fields IS NULL, raw_line, NULL) AS raw_line",
    )


def get_accepted_legs(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(col("status") == ACCEPTED_STATUS).select(
        "line_id", "file_name", *LEGS.columns
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(col("status") != ACCEPTED_STATUS).select(
        "line_id", "file_name", "status", "raw_line"
    )
