"""Row numbers within groups that may be as large as the whole table.

`Window.partitionBy(g).orderBy(..)` sends each group to one task: fine for small groups,
fatal for an id-like column with a level per row. Here the rows are range-partitioned on
(group, order), sorted within partitions and numbered locally; a small table of per
(partition, group) counts turns local numbers into group-wide ones. It has at most
partitions x groups rows and is joined back on those keys.

The sorted, numbered table is written to the session's shared folder so that both uses see
the same numbers, and a lost executor does not renumber anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_LOCAL_BITS = 33


def row_number_within(df: DataFrame, group: str, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add `name`: the 0-based position of each row within its `group` under `order`.

    `order` must make positions unique within a group (include a key as the last term).
    """
    from tabloom.session import checkpointed

    keys = [F.col(group).asc_nulls_first(), *order]
    numbered = checkpointed(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__pid", F.shiftright(F.col("__mid"), _LOCAL_BITS))
        .withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))),
        "numbered",
    )
    blocks = numbered.groupBy("__pid", group).agg(
        F.min("__local").alias("__first"), F.count(F.lit(1)).alias("__cnt")
    )
    before = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__offset", F.coalesce(F.sum("__cnt").over(before), F.lit(0)))
    out = numbered.join(blocks, ["__pid", group])
    pos = F.col("__offset") + F.col("__local") - F.col("__first")
    return out.withColumn(name, pos).drop("__mid", "__pid", "__local", "__first", "__cnt", "__offset")
