"""Readings that were probably reported in a unit a thousand times too large or too small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.lookups import small_table
from rivulet.operators.ranks import quantiles_of_sorted, sorted_values
from rivulet.schemas import CANONICAL_COLUMNS

STATION_KEYS = ["origin", "station_id", "param_code", "unit"]
#: Units in which a ratio of two values means nothing: degrees Celsius, and none at all (pH).
UNITS_WITHOUT_RATIO = ["Cel", ""]
SLIP, MIN_READINGS = 1000, 5


def unit_slip_suspects(harmonized: DataFrame) -> DataFrame:
    """Readings nearer to ``SLIP`` times or one ``SLIP``-th of their station's median than to the median itself.

    Each comes with ``station_median`` and the ``likely_value`` meant. Distance is measured on a logarithmic scale. Stations
    with fewer than ``MIN_READINGS`` readings of a parameter are left out. Only stations whose smallest or largest value is a
    suspect are joined back to the readings, which are usually few enough to be broadcast.
    """
    readings = harmonized.where(~F.col("unit").isin(UNITS_WITHOUT_RATIO))
    ordered = sorted_values(readings, STATION_KEYS, "value")
    medians = quantiles_of_sorted(ordered, STATION_KEYS, {"station_median": 0.5}).where(F.col("n") >= MIN_READINGS)
    extremes = ordered.groupBy(*STATION_KEYS).agg(F.min("value").alias("least"), F.max("value").alias("most"))
    limit = SLIP ** 0.5
    high = lambda value: F.col(value) / F.col("station_median") > limit
    low = lambda value: F.col(value) / F.col("station_median") < 1 / limit
    stations = small_table(medians.join(extremes, STATION_KEYS).where(high("most") | low("least")).select(*STATION_KEYS, "station_median"))
    return readings.join(stations, STATION_KEYS).where(high("value") | low("value")).select(
        *CANONICAL_COLUMNS, "station_median", F.when(high("value"), F.col("value") / SLIP).otherwise(F.col("value") * SLIP).alias("likely_value"))
