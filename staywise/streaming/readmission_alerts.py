"""Early readmissions reported while stays arrive.

A stream of admission rows is dealt to groups of patients. For each group the stream's state holds
the stays seen so far, so a row that arrives late, however late, finds its place among them: it may form new
pairs, and it withdraws the pair of the two stays it falls between. Each change of a stay's
next early readmission is appended to a log with its number among the group's changes. The file sink
commits each batch of changes once, together with the stream's checkpoint, so a stop and
restart neither loses nor repeats one. The newest change of each stay is what holds.

A group's state is one value, of 40 bytes for each stay. All patients of a group are followed
at once, since most have few stays and a call for each would take far longer than its work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.periods import DEFAULT_GAP, DEFAULT_PERIOD, Gap, Period, ts_literal
from ..operators.episodes import stays_in_period

_DAY = 86_400_000_000
_EPOCH = "1970-01-01 00:00:00"
#: Stands for a missing time.
_OPEN = -(2**63)
_STAY = ["patient_id", "admission_id", "admitted", "discharged", "recorded"]
_FOUND = ["patient_id", "admission_id", "next_admission_id", "gap_days", "known"]
_STATE = "change bigint, stays binary"
_CHANGE = "patient_id bigint, admission_id bigint, next_admission_id bigint, gap_days bigint, known bigint, change bigint"


def alert_feed(
    arrivals: DataFrame, log: str, checkpoint: str, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, groups: int = 1024
) -> DataStreamWriter:
    """A stream writer that follows ``arrivals``, a stream of admission rows, and appends changes of alerts to the folder ``log``.

    A stay that is sent again counts as it was recorded last. Start the writer with a trigger of the caller's choice.
    ``groups`` is the number of groups that patients are dealt to; a stream that goes on from ``checkpoint`` needs the same.
    """

    def follow(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        change, held = state.get if state.exists else (0, b"")
        before = np.frombuffer(held, np.int64).reshape(-1, len(_STAY))
        after = _latest(np.concatenate([before, *(rows[_STAY].to_numpy(np.int64) for rows in arrived)]))
        state.update((change + 1, after.tobytes()))
        old, new = _pairs(before, gap), _pairs(after, gap)
        stay = _FOUND[:2]
        yield _without(new, old, _FOUND).assign(change=change + 1)
        yield _without(old[stay], new[stay], stay).reindex(columns=_FOUND).astype("Int64").assign(change=change + 1)

    times = {"admitted": "admitted_at", "discharged": "discharged_at", "recorded": "recorded_at"}
    stays = stays_in_period(arrivals, period).filter("patient_id is not null")
    stays = stays.select(*_STAY[:2], *[F.coalesce(_micros(at), F.lit(_OPEN)).alias(c) for c, at in times.items()])
    dealt = stays.withColumn("group", F.pmod(F.xxhash64("patient_id"), F.lit(groups)))
    changes = dealt.groupBy("group").applyInPandasWithState(follow, _CHANGE, _STATE, "append", GroupStateTimeout.NoTimeout)
    return changes.writeStream.format("parquet").option("path", log).option("checkpointLocation", checkpoint).outputMode("append")


def current_alerts(spark: SparkSession, log: str) -> DataFrame:
    """The early readmissions that hold after all changes in ``log``.

    ``patient_id, admission_id, next_admission_id, gap_days`` and ``known_at``, when the later of the two stays was recorded.
    """
    changes = spark.read.schema(_CHANGE).parquet(log)
    newest = changes.groupBy("patient_id", "admission_id").agg(F.max_by(F.struct("next_admission_id", "gap_days", "known"), "change").alias("found"))
    known_at = ts_literal(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.col("found.known")
    held = newest.filter("found.next_admission_id is not null")
    return held.select("patient_id", "admission_id", "found.next_admission_id", "found.gap_days", known_at.alias("known_at"))


def _micros(at: str) -> Column:
    """Microseconds from 1970 to a local time, without regard to the session's time zone."""
    return ((F.col(at) - ts_literal(_EPOCH)).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("long")


def _latest(stays: np.ndarray) -> np.ndarray:
    """Each stay as it was recorded last, by patient and time of entry."""
    patient, stay, admitted, discharged, recorded = stays.T
    stays = stays[np.lexsort((discharged, admitted, recorded, stay, patient))]
    newest = np.append((stays[1:, :2] != stays[:-1, :2]).any(axis=1), True)[: len(stays)]
    patient, stay, admitted, _, _ = stays[newest].T
    return stays[newest][np.lexsort((stay, admitted, patient))]


def _pairs(stays: np.ndarray, gap: Gap) -> pd.DataFrame:
    """Each stay that a return within ``gap`` follows, with the return, the whole days between, and when both were recorded."""
    patient, stay, admitted, discharged, recorded = stays.T
    ended = discharged[:-1] != _OPEN
    between = admitted[1:] - np.where(ended, discharged[:-1], admitted[1:])
    days = np.sign(between) * (np.abs(between) // _DAY)
    early = (patient[1:] == patient[:-1]) & ended & (days >= gap.lo) & (days <= gap.hi)
    found = patient[:-1], stay[:-1], stay[1:], days, np.maximum(recorded[1:], recorded[:-1])
    return pd.DataFrame({c: values[early] for c, values in zip(_FOUND, found)})


def _without(rows: pd.DataFrame, others: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """The ``rows`` that aren't among ``others``."""
    marked = rows.merge(others, "left", columns, indicator="_side")
    return marked.loc[marked["_side"] == "left_only", columns]
