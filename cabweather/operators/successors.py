"""Linking each row of a group to the next one, for groups of any size.

The rows of a group are dealt into blocks of time, so one busy cab spreads over
many tasks.  Inside a block each row sees its successor in a window.  A block's last
row continues with the first row of the group's next block, which comes from
one summary row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, group: str, time: str, order: list[str], carried: list[str],
              unit: str = "HOUR") -> DataFrame:
    """Adds ``next``, a struct of the ``carried`` columns of the following row.

    Rows of a group follow each other in ascending order of ``time``, then of ``order``,
    nulls first; ``time`` is never null.  The last row of a group has a null ``next``.
    """
    keys = [F.asc_nulls_first(c) for c in [time, *order]]
    rows = rows.withColumn("_block", F.date_trunc(unit, time))
    inside = Window.partitionBy(group, "_block").orderBy(*keys)
    payload = F.struct(*carried)
    # Nulls sort lowest in a struct too, so its minimum is the block's first row.
    firsts = rows.groupBy(group, "_block").agg(
        F.min(F.struct(time, *order, payload.alias("_row")))["_row"].alias("_first"))
    follows = Window.partitionBy(group).orderBy("_block")
    after = firsts.select(group, "_block", F.lead("_first").over(follows).alias("_after"))
    linked = rows.withColumn("_inside", F.lead(payload).over(inside))
    return (linked.join(after, [group, "_block"])
            .withColumn("next", F.coalesce("_inside", "_after"))
            .drop("_block", "_inside", "_after"))
