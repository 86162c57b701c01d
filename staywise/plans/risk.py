"""The risk that a discharged patient soon comes back."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import DEFAULT_GAP, DEFAULT_PERIOD, Gap, Period, ts_literal
from ..functions.time import elapsed_hours, whole_days
from ..operators.episodes import ORDER, entry_hour, stay_sequence, stays_in_period
from ..operators.sequence import DEFAULT_SPLIT, HIGHEST, TOTAL, KeySplit, fold_before_within_key, hot_keys
from ..sources.tables import Tables

#: Signs of risk, each with the number of steps that it is measured in.
_STEPS = {"visits": 24, "absence": 20, "length": 12}


def readmission_risk_scores(
    t: Tables,
    learn_before: str | date | datetime = "2024-01-01 00:00:00",
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Score every discharged stay of the period with the risk of an early readmission.

    The risk depends on how often the patient has been in hospital since records began, how long ago the last of these stays ended,
    and the length of the stay itself; so it is known at discharge, and no later stay can change
    it. A logistic regression learns from the discharged stays that began before ``learn_before``, and only
    from returns before then. These stays are first counted by the steps of the three signs, so it fits a table of a few thousand
    rows, in a fixed order, whatever the number of stays. Without stays to learn from, or if all ended
    alike, every stay gets the same risk.

    One row per stay: ``admission_id, risk`` (0 to 1) and ``readmitted``, whether it was followed by an early readmission in the period.
    """
    ever = stays_in_period(t.admissions, None)
    hot = hot_keys(ever, "patient_id", split)
    stays = stay_sequence(t.admissions, None, split, hot)
    signs = _with_signs(stays, ever.agg(F.min("admitted_at").alias("began")), split, hot).filter("discharged_at is not null")
    returned = gap.contains(whole_days("next_admitted_at", "discharged_at"))
    cut = ts_literal(learn_before)

    known = signs.filter(F.col("admitted_at") < cut)
    outcome = F.coalesce(returned & (F.col("next_admitted_at") < cut), F.lit(False)).cast("double").alias("outcome")
    counts = known.groupBy(*_STEPS, outcome).agg(F.count("*").cast("double").alias("stays"))
    in_period = F.coalesce(returned & period.contains("next_admitted_at"), F.lit(False)).alias("readmitted")
    scored = signs.filter(period.contains("admitted_at")).select("admission_id", *_STEPS, in_period)
    nobody = t.admissions.filter(F.col("patient_id").isNull() & F.col("discharged_at").isNotNull() & period.contains("admitted_at"))
    scored = scored.union(nobody.select("admission_id", *[F.lit(0) for _ in _STEPS], F.lit(False)))
    return _scored(scored, counts.coalesce(1).sortWithinPartitions(*_STEPS, "outcome").checkpoint())


def _with_signs(stays: DataFrame, records: DataFrame, split: KeySplit, hot: list) -> DataFrame:
    earlier = {"_stays": (TOTAL, F.lit(1)), "_left": (HIGHEST, F.greatest("admitted_at", "discharged_at"))}
    history = fold_before_within_key(stays, "patient_id", ORDER, earlier, entry_hour(), split, hot).join(F.broadcast(records))
    months = elapsed_hours("admitted_at", "began") / (24 * 30) + 1
    away = F.greatest(elapsed_hours("admitted_at", "_left") / 24, F.lit(0))
    return history.select(
        *stays.columns,
        _step("visits", F.log2(1 + 10 * F.coalesce("_stays", F.lit(0)) / months) * 4),
        _step("absence", F.coalesce(1 + F.log2(1 + away) * 2, F.lit(0))),
        _step("length", F.log2(1 + F.greatest(elapsed_hours("discharged_at", "admitted_at") / 24, F.lit(0))) * 2),
    )


def _step(name: str, value: Column) -> Column:
    return F.least(F.floor(value), F.lit(_STEPS[name] - 1)).cast("int").alias(name)


def _scored(stays: DataFrame, counts: DataFrame) -> DataFrame:
    found = counts.agg(F.sum("stays").alias("stays"), F.sum(F.col("stays") * F.col("outcome")).alias("returns")).first()
    if not found["returns"] or found["returns"] == found["stays"]:
        rate = found["returns"] / found["stays"] if found["stays"] else 0.0
        return stays.select("admission_id", F.lit(rate).alias("risk"), "readmitted")
    sizes = stays.sparkSession.createDataFrame([tuple(steps - 1 for steps in _STEPS.values())], ", ".join(f"{c} int" for c in _STEPS))
    coded = [f"{c}_coded" for c in _STEPS]
    coder = OneHotEncoder(inputCols=list(_STEPS), outputCols=coded, dropLast=False).fit(sizes)
    features = Pipeline(stages=[coder, VectorAssembler(inputCols=[*coded, *_STEPS], outputCol="features")]).fit(sizes)
    learner = LogisticRegression(labelCol="outcome", weightCol="stays", regParam=0.001)
    model = learner.fit(features.transform(counts))
    risk = F.round(vector_to_array("probability")[1], 9).alias("risk")
    return model.transform(features.transform(stays)).select("admission_id", risk, "readmitted")
