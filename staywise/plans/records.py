"""Patient records that may belong to one person."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.tables import Tables

#: Lower-case letters of the Latin blocks that are one of a to z with accents or a cedilla, and those plain letters.
_ACCENTED = [chr(c) for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)) if chr(c).islower() and unicodedata.normalize("NFD", chr(c))[0] in "abcdefghijklmnopqrstuvwxyz"]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def comparable_name(name: Column) -> Column:
    """The name without case, accents and cedillas on a to z, and surplus white space; NULL when nothing is left."""
    plain = F.translate(F.lower(name), "".join(_ACCENTED), "".join(_PLAIN))
    plain = F.regexp_replace(plain, r"(?<=[a-z])\p{Mn}+", "")
    return F.nullif(F.trim(F.regexp_replace(plain, r"(?U)\s+", " ")), F.lit(""))


def patient_record_groups(t: Tables) -> DataFrame:
    """Group patient records by shared taxpayer number, or by equal name, birth date and mother's name.

    Groups are closed: records matched through others, by chains of any length, are in one group. Each record
    is linked with the smallest one of its number and of its names only, so a number that very many records
    share gives no more links than it has records.

    One row per record: ``patient_id, group_id`` (the smallest id of its group) and ``records`` in the group.
    """
    names = F.struct(comparable_name(F.col("name")).alias("name"), "birth_date", comparable_name(F.col("mother_name")).alias("mother"))
    complete = names["name"].isNotNull() & F.col("birth_date").isNotNull() & names["mother"].isNotNull()
    by_number = _links(t.patients.select("patient_id", F.col("tax_id").alias("match")))
    by_names = _links(t.patients.select("patient_id", F.when(complete, names).alias("match")))
    groups = connected_components(by_number.union(by_names)).toDF("patient_id", "component")
    labelled = t.patients.select("patient_id").join(groups, "patient_id", "left")
    labelled = labelled.select("patient_id", F.coalesce("component", "patient_id").alias("group_id"))
    sizes = groups.groupBy(F.col("component").alias("group_id")).agg(F.count("*").alias("found"))
    return labelled.join(sizes, "group_id", "left").select("patient_id", "group_id", F.coalesce("found", F.lit(1)).cast("long").alias("records"))


def _links(records: DataFrame) -> DataFrame:
    """Each record with the smallest one of its ``match``, without records that match no other."""
    known = records.filter("match is not null")
    firsts = known.groupBy("match").agg(F.min("patient_id").alias("first"), F.count("*").alias("records")).filter("records > 1")
    return known.join(firsts, "match").select("patient_id", "first").filter("patient_id != first")
