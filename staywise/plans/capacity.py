"""Reports for planning beds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import Tables


def daily_bed_census(t: Tables, first: str | date = "2024-01-01", last: str | date = "2024-12-31") -> DataFrame:
    """Stays that occupy a bed at 00:00 of each day from ``first`` to ``last``, by specialty name.

    A stay occupies a bed at every midnight after its entry, up to and including its discharge. Open stays
    are counted apart, in ``open_stays``, since a missing discharge may also be a missing record. Stays that are discharged
    before entry never count; stays with no known specialty come under NULL.

    Each stay becomes two changes, one on its first day and one on the day after its last, which are
    added up by day at once. Running sums then cover days and specialties only, however long or many the stays are.
    """
    start, end = (F.lit(str(day)).cast("date") for day in (first, last))
    entered, left = F.to_date("admitted_at"), F.to_date("discharged_at")
    is_open = F.col("discharged_at").isNull()
    counted = t.admissions.filter(F.col("admitted_at").isNotNull() & (is_open | (F.col("discharged_at") >= F.col("admitted_at"))))
    spans = counted.select(
        "specialty_id",
        is_open.alias("is_open"),
        F.greatest(F.date_add(entered, 1), start).alias("first_day"),
        F.least(F.coalesce(left, end), end).alias("last_day"),
    ).filter("first_day <= last_day")
    begins = F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change"))
    ends = F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change"))
    changes = spans.select("specialty_id", "is_open", F.inline(F.array(begins, ends)))
    by_id = changes.groupBy("specialty_id", "day").agg(
        F.sum(F.when(~F.col("is_open"), F.col("change")).otherwise(0)).alias("stays"),
        F.sum(F.when(F.col("is_open"), F.col("change")).otherwise(0)).alias("open_stays"),
    )
    named = by_id.join(t.specialties, "specialty_id", "left").groupBy("specialty_name", "day")
    by_name = named.agg(F.sum("stays").alias("stays"), F.sum("open_stays").alias("open_stays"))

    so_far = Window.partitionBy("specialty_name").orderBy("day")
    levels = by_name.select(
        "specialty_name",
        "day",
        F.lead("day", 1).over(so_far).alias("next_day"),
        F.sum("stays").over(so_far).alias("stays"),
        F.sum("open_stays").over(so_far).alias("open_stays"),
    ).filter("next_day is not null and (stays > 0 or open_stays > 0)")
    days = F.explode(F.sequence("day", F.date_sub("next_day", 1)))
    return levels.select(days.alias("day"), "specialty_name", "stays", "open_stays")
