"""UTC calendar arithmetic that does not depend on the session time zone.

Spark renders and truncates ``TimestampType`` values in the session zone, so
``date_format(ts, 'yyyy-MM')`` gives a different month in New York than in
London. Every helper here works on ``unix_micros`` with integer arithmetic,
which is exact, zone-free and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_HALF_HOUR = 1_800_000_000

# An ISO-8601 date-time: date, optional time with optional seconds and
# fraction, optional zone designator.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_micros(ts: Column | str, unit: int) -> Column:
    micros = F.unix_micros(_col(ts))
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_day_start(ts: Column | str) -> Column:
    """An instant truncated to 00:00 UTC of its day."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_DAY))


def utc_hour_of_day(ts: Column | str) -> Column:
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def half_hour_slot(ts: Column | str) -> Column:
    """Index 0..47 of the half-hour of the UTC day an instant falls in."""
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / MICROS_PER_HALF_HOUR).cast("int")


def utc_iso_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` of an instant in UTC (seconds truncated)."""
    seconds = (F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / 1_000_000).cast("long")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
        two((seconds / 3600).cast("long")), F.lit(":"), two(F.pmod(seconds / 60, 60).cast("long")), F.lit(":"),
        two(F.pmod(seconds, 60)), F.lit("Z"))


def date_start_utc(d: Column | str) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * MICROS_PER_DAY)


def month_start_date(month: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month."""
    return F.to_date(F.concat(_col(month), F.lit("-01")))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Exact difference of two instants in hours, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def parse_utc_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text as an instant; text without a zone is read as UTC.

    Anything that is not ISO date-time text gives null rather than failing
    the job, and the session time zone never enters the result. One regular
    expression checks the shape; the rest are fixed-position checks: a
    missing time becomes 00:00:00, missing seconds become :00 (Spark's cast
    only accepts minutes without a zone) and a missing zone becomes 'Z'.
    """
    t = F.trim(_col(text))
    date_only = F.substring(t, 11, 1).isin("T", " ") == F.lit(False)
    with_time = F.when(date_only, F.concat(F.substring(t, 1, 10), F.lit("T00:00:00"), F.substring(t, 11, 99)))
    no_seconds = F.substring(t, 17, 1) != F.lit(":")
    with_seconds = with_time.when(
        no_seconds, F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 99))).otherwise(t)
    tail = F.substring(with_seconds, 20, 99)
    zoned = (F.instr(tail, "Z") > 0) | (F.instr(tail, "+") > 0) | (F.instr(tail, "-") > 0)
    full = F.when(zoned, with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), full.try_cast("timestamp"))
