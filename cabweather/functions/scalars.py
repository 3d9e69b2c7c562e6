"""Column expressions shared by the jobs.

All of them are built from Spark's native functions, so they stay inside
whole-stage code generation and are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabweather.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_digest(c: Column | str) -> Column:
    """16 bytes that stand for a long text id, null if it is null.

    Grouping by them moves a fraction of the bytes; two ids share them with a probability
    below 1e-18 even among 10^10 ids.
    """
    return F.unhex(F.md5(_col(c)))


def second_rate(total: Column | str = "trip_total",
                seconds: Column | str = "trip_seconds") -> Column:
    """Cost per second; null when either side is null or seconds is zero."""
    return F.try_divide(_col(total).cast("double"), _col(seconds).cast("double"))


def trip_year(ts: Column | str = "trip_start_timestamp") -> Column:
    """Calendar year of a timestamp, as an int."""
    return F.year(_col(ts)).cast("int")


def month_key(c: Column | str) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def day_key(ts: Column | str = "trip_start_timestamp") -> Column:
    """Calendar date of a timestamp, no time zone conversion."""
    return F.to_date(_col(ts))


def hhmm(ts: Column | str = "trip_start_timestamp") -> Column:
    """Hour and minute as one integer: 07:05:59 gives 705 (seconds cut off)."""
    c = _col(ts)
    return (F.hour(c) * 100 + F.minute(c)).cast("int")


def observation_time(c: Column | str = "time", default: int = 1200) -> Column:
    """HHMM text of an observation as an integer; a missing time means noon.

    '0700' and '700' both give 700 and '2400' stays 2400, so a reading
    stamped 2400 never precedes a trip of the same day.  Text that is not a
    number is treated like a missing time.
    """
    text = F.trim(_col(c))
    number = F.when(text.rlike(r"^[0-9]+$"), text).try_cast("int")
    return F.coalesce(number, F.lit(default))


def truncate_int(c: Column | str) -> Column:
    """Truncate a number toward zero to an int."""
    return _col(c).cast("double").cast("int")


def money(c: Column | str) -> Column:
    """A money amount as decimal(18,2), rounded to the cent; null if it does not fit."""
    return _col(c).try_cast(MONEY)


FULL_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def row_fingerprint(cols: list[str], doubles: frozenset[str] = frozenset()) -> Column:
    """A 256-bit digest of a whole row, nulls told apart from empty text.

    Whole rows are compared by it: 32 bytes a row are kept and moved, a small
    fraction of the data.  Two distinct rows share a digest with
    probability far below 2^-100 even for 10^12 rows.  Negative zero in
    the ``doubles`` columns is written as zero, as grouping treats them.
    """
    fields = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).alias(c) if c in doubles
              else F.col(c) for c in cols]
    # The default formats stop at milliseconds.
    text = F.to_json(F.struct(*fields), {"timestampFormat": FULL_TIMESTAMP,
                                         "timestampNTZFormat": FULL_TIMESTAMP})
    return F.unhex(F.sha2(text, 256))


def double_columns(df: DataFrame) -> frozenset[str]:
    return frozenset(f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float"))
