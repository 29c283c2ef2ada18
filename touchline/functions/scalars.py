"""Column expressions shared by the loads, staging views and marts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 zone designator at the end of a time part: Z, +hh:mm, +hhmm or +hh.
# A date alone has none, though it ends like one.
_ZONE_SUFFIX = r"([T ].*?)(Z|z|[+-]\d{2}(:?\d{2})?)$"
_OFFSET = r"[T ].*([+-])(\d{2}):?(\d{2})?$"


def utc_instant(text: Column) -> Column:
    """Read ISO-8601 instant text as a zoneless timestamp holding UTC wall-clock time.

    The zone designator is stripped and the wall-clock part parsed as a
    TIMESTAMP_NTZ; an explicit offset is then subtracted. No step consults the
    session time zone, so 2025-08-17T16:30:00Z gives 2025-08-17 16:30:00 in a
    UTC session and in a Tokyo session alike. Unparseable text gives NULL.
    """
    # The feed's usual form, ...T16:30:00Z, takes a cast without any regex.
    zulu = F.when(
        text.endswith("Z"),
        F.substring(text, F.lit(1), F.length(text) - 1).try_cast("timestamp_ntz"),
    )
    local = F.regexp_replace(text, _ZONE_SUFFIX, "$1").try_cast("timestamp_ntz")
    sign = F.regexp_extract(text, _OFFSET, 1)
    hours = F.regexp_extract(text, _OFFSET, 2)
    minutes = F.regexp_extract(text, _OFFSET, 3)
    offset_minutes = F.when(sign == "", F.lit(0)).otherwise(
        F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
        * (
            hours.cast("int") * 60
            + F.coalesce(F.nullif(minutes, F.lit("")).cast("int"), F.lit(0))
        )
    )
    general = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(text.endswith("Z"), zulu).otherwise(general)


def zero_if_null(column: Column) -> Column:
    """Cast to int and replace NULL by 0, as the staging views do for counters."""
    return F.coalesce(column.cast("int"), F.lit(0))


def result_letter(scored: Column, conceded: Column) -> Column:
    """'W', 'D' or 'L' for one side; a NULL score on either side is a loss."""
    return F.when(scored > conceded, "W").when(scored == conceded, "D").otherwise("L")


def points_earned(scored: Column, conceded: Column) -> Column:
    """3 for a win, 1 for a draw, otherwise 0, matching result_letter."""
    return F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)


def exact_rate(
    numerator: Column, denominator: Column, places: int, multiplier: int = 1
) -> Column:
    """numerator * multiplier / denominator, rounded half away from zero, as double.

    The division runs on DECIMAL(20,0) operands, which Spark carries to 18
    decimal places, so a rate such as 23 wins of 80 (28.75 %) rounds to 28.8
    rather than to the 28.7 that binary floating point gives. A zero
    denominator gives NULL instead of an error.
    """
    num = (numerator.cast("long") * F.lit(multiplier)).cast("decimal(20,0)")
    den = denominator.cast("decimal(20,0)")
    ratio = F.when(den != 0, num / den)
    return F.round(ratio, places).cast("double")


def exact_rate_sql(numerator: str, denominator: str, places: int, multiplier: int = 1) -> str:
    """DuckDB SQL for exact_rate in integer arithmetic: round half away from zero.

    round(n/d, s) = sign(n) * sign(d) * floor((2 * 10^s * |n| + |d|) / (2 * |d|)) / 10^s,
    computed on BIGINTs so no floating-point division can misround a tie.
    """
    scale = 10**places
    num = f"(CAST({numerator} AS BIGINT) * {multiplier})"
    den = f"CAST({denominator} AS BIGINT)"
    return (
        f"CASE WHEN {den} = 0 THEN NULL ELSE "
        f"CAST(sign({num}) * sign({den}) * ((2 * {scale} * abs({num}) + abs({den})) // (2 * abs({den}))) AS DOUBLE)"
        f" / {scale} END"
    )
