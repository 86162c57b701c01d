"""Declared schemas of the hospital extract and a lazy bundle that loads them.

The extract is one fact table of stays (``admissions``), a bridge of coded
diagnoses per stay (``admission_diagnoses``) and dimensions for patients,
diagnoses, specialties and the codes each specialty expects to treat.

Every reader checks the stored columns against the declared schema: a missing
or mistyped column fails fast, before any report runs on wrong data, and
columns beyond the declared ones are dropped so that no undeclared identifier
can leak into a report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADMISSIONS = T.StructType(
    [
        T.StructField("admission_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("admitted_at", T.TimestampNTZType()),
        T.StructField("discharged_at", T.TimestampNTZType()),
        T.StructField("specialty_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

ADMISSION_DIAGNOSES = T.StructType(
    [
        T.StructField("admission_id", T.LongType()),
        T.StructField("diagnosis_id", T.LongType()),
        T.StructField("priority", T.StringType()),
    ]
)

DIAGNOSES = T.StructType(
    [
        T.StructField("diagnosis_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

SPECIALTIES = T.StructType(
    [
        T.StructField("specialty_id", T.LongType()),
        T.StructField("specialty_name", T.StringType()),
    ]
)

PATIENTS = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("tax_id", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("sex", T.StringType()),
        T.StructField("mother_name", T.StringType()),
    ]
)

SPECIALTY_CODE_LISTS = T.StructType(
    [
        T.StructField("specialty_id", T.LongType()),
        T.StructField("codes", T.ArrayType(T.StringType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "admissions": ADMISSIONS,
    "admission_diagnoses": ADMISSION_DIAGNOSES,
    "diagnoses": DIAGNOSES,
    "specialties": SPECIALTIES,
    "patients": PATIENTS,
    "specialty_code_lists": SPECIALTY_CODE_LISTS,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _same_type(stored.elementType, declared.elementType)
    return type(stored) is type(declared)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and keep only declared columns.

    A taxpayer number stored as a whole decimal (``decimal(p, 0)`` with p <= 18)
    is accepted and cast to bigint, since it is the same number; any other type
    difference fails.
    """
    declared = SCHEMAS[name]
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    columns = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{name}.{f.name} is missing")
            continue
        got = stored[f.name]
        if _same_type(got, f.dataType):
            columns.append(df[f.name])
        elif (
            name == "patients"
            and f.name == "tax_id"
            and isinstance(got, T.DecimalType)
            and got.scale == 0
            and got.precision <= 18
        ):
            columns.append(df[f.name].cast("bigint").alias(f.name))
        else:
            problems.append(f"{name}.{f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*columns)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` and conform it to its declared schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)


@dataclass
class Tables:
    """The extract's tables as DataFrames, read lazily on first use.

    Build it with :meth:`load` for a folder of Parquet files, or pass
    DataFrames directly (for example frames read over JDBC or built in tests);
    directly passed frames are conformed to the declared schemas as well.
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Tables:
        return cls(spark=spark, folder=folder)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        return cls(spark=spark, frames={k: conform(v, k) for k, v in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = read_table(self.spark, self.folder, name)
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> Tables:
        """A copy of the bundle with some tables swapped, e.g. to run a report on changed inputs."""
        merged = dict(self.frames)
        merged.update({k: conform(v, k) for k, v in frames.items()})
        return Tables(spark=self.spark, folder=self.folder, frames=merged)

    @property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @property
    def admission_diagnoses(self) -> DataFrame:
        return self.table("admission_diagnoses")

    @property
    def diagnoses(self) -> DataFrame:
        return self.table("diagnoses")

    @property
    def specialties(self) -> DataFrame:
        return self.table("specialties")

    @property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @property
    def specialty_code_lists(self) -> DataFrame:
        return self.table("specialty_code_lists")
