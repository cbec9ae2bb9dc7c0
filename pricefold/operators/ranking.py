"""1-based positions within groups, computed without gathering a group.

row_number() over a window partitioned by the group moves every row of a
group into one task.  When one group can hold most of the data (a search term
that matches everything), that task does all the work.  Here rows are range
partitioned on (group, order), so a large group spans many partitions; each
partition numbers its rows locally and a small per-(partition, group) count
table turns local numbers into positions within the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from pricefold.session import checkpoint_root


def positions_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                            name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add `name`: the 1-based position of each row within its group by
    `order`.  `order` together with `group_cols` must be a total order (no
    ties), which makes positions deterministic.

    The range-partitioned, locally numbered rows are checkpointed to the
    session's checkpoint folder: both the count table and the final numbering
    must see the same partition boundaries, even if an executor is lost.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order)
    numbered = (df.repartitionByRange(n, *sort_keys)
                .sortWithinPartitions(*sort_keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    counts = numbered.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group_cols, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(offsets, ["_part", *group_cols], "inner")
            .withColumn(name, F.col("_offset") + F.col("_seq") - F.col("_first") + 1)
            .drop("_part", "_seq", "_first", "_offset"))


def positions_in_small_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                              name: str = "position") -> DataFrame:
    """row_number() within groups known to be small (for example the offers of
    one barcode, bounded by the number of banners)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
