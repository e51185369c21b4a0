"""Monthly statistics kept current by changes instead of being computed anew.

Each station, parameter and calendar month has a count, a sum and a sum of squares. A batch of measurement versions takes
back what the versions that it replaces had added, and adds what the new ones give. Sums are decimals, so taking back
leaves nothing behind, and their order doesn't matter. Every batch writes its changes to a folder of its own, which a
repeated batch writes again with the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.dates import month_of_year
from rivulet.schemas import MONTHLY_KEYS
from rivulet.streaming.waterbase import BATCH_COLUMN

GROUP = [*MONTHLY_KEYS, "month"]
# Squares are summed in two parts, so that tiny ones keep their digits and large ones fit.
_SUMS = {"n": "bigint", "total": "decimal(38,18)", "squares": "decimal(38,9)", "small_squares": "decimal(38,27)"}
# A spread below this share of the squares is rounding.
_NOTHING = 1e-14


def _merged(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*GROUP).agg(*[F.sum(name).cast(kind).alias(name) for name, kind in _SUMS.items()])


def _amounts(harmonized: DataFrame, taken_back: bool = False) -> DataFrame:
    """What each reading adds to its group, or takes from it. Readings with a null in a key belong to none."""
    value = F.col("value")
    large = (value * value).cast(_SUMS["squares"])
    amounts = {"n": F.lit(1), "total": value, "squares": large, "small_squares": value * value - large.cast("double")}
    rows = harmonized.withColumn("month", month_of_year("date")).dropna(subset=[k for k in GROUP if k not in ("lat", "lon")]).where("lat is not null and lon is not null")
    change = F.negate if taken_back else F.positive
    return rows.select(*GROUP, *[change(amount.cast(_SUMS[name])).alias(name) for name, amount in amounts.items()])


def group_sums(harmonized: DataFrame, taken_back: bool = False) -> DataFrame:
    """What readings add to their groups, or take from them."""
    return _merged(_amounts(harmonized, taken_back))


def statistics(groups: DataFrame, emptied: bool = False) -> DataFrame:
    """Count, mean, sample standard deviation and coefficient of variation of every group that has readings, from one row per group.

    With ``emptied``, groups that have none any more follow with nulls.
    """
    groups = groups.withColumn("n", F.when(F.col("n") > 0, F.col("n")))
    n, total, large, small = (F.col(name).cast("double") for name in _SUMS)
    squares = large + small
    spread = squares - total * total / n
    std = F.when(F.col("n") > 1, F.sqrt(F.when(spread > _NOTHING * squares, spread).otherwise(0.0) / (n - 1)))
    found = (groups if emptied else groups.where("n > 0")).select(*GROUP, F.col("n").alias("count"), (total / n).alias("mean"), std.alias("std"))
    return found.withColumn("cv", F.try_divide("std", "mean"))


def write_start(sums: DataFrame, path: str, upto: int) -> None:
    """Write the groups' state after batch ``upto``, from which changes are counted on."""
    _merged(sums).withColumn("upto", F.lit(upto)).write.mode("overwrite").parquet(f"{path}/start")


def started_after(spark: SparkSession, path: str) -> int | None:
    """The last batch that the state at the start holds, or None if there is no state yet."""
    try:
        start = spark.read.parquet(f"{path}/start").select("upto").first()
    except AnalysisException:
        return None
    return -1 if start is None else start[0]


def current_sums(spark: SparkSession, path: str, touched: DataFrame | None = None) -> DataFrame:
    """One row per group, or per group in ``touched``: the state at the start and all changes since."""
    start = spark.read.parquet(f"{path}/start").drop("upto")
    try:
        sums = start.unionByName(spark.read.parquet(f"{path}/changes").drop(BATCH_COLUMN))
    except AnalysisException:
        return start
    return _merged(sums if touched is None else sums.join(touched, GROUP, "left_semi"))


def write_started(spark: SparkSession, path: str, batch_id: int) -> None:
    """Write the statistics of all groups after the batch that the state at the start ends with."""
    statistics(current_sums(spark, path)).write.mode("overwrite").parquet(f"{path}/monthly/{BATCH_COLUMN}={batch_id}")


def apply_change(spark: SparkSession, path: str, batch_id: int, added: DataFrame, taken_back: DataFrame) -> None:
    """Write the changes of a batch, and then the new statistics of the groups that it touches, with a null count for emptied ones."""
    folder = f"{path}/changes/{BATCH_COLUMN}={batch_id}"
    changes = _merged(_amounts(added).unionByName(_amounts(taken_back, True)))
    changes.where(" or ".join(f"{name} <> 0" for name in _SUMS)).write.mode("overwrite").parquet(folder)
    touched = spark.read.parquet(folder).select(*GROUP)
    statistics(current_sums(spark, path, touched), emptied=True).write.mode("overwrite").parquet(f"{path}/monthly/{BATCH_COLUMN}={batch_id}")
