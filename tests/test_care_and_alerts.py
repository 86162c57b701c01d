"""Episodes of care, bed census, patient record groups, risk scores and streamed alerts against plain Python models.

All stays and patients that the tests build are made up.
"""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from staywise import Tables
from staywise.functions.periods import Period
from staywise.operators.episodes import care_episodes, early_readmissions
from staywise.operators.sequence import KeySplit
from staywise.plans.capacity import daily_bed_census
from staywise.plans.records import patient_record_groups
from staywise.plans.risk import readmission_risk_scores
from staywise.sources.storage import fresh_location
from staywise.streaming.readmission_alerts import alert_feed, current_alerts

DAY = timedelta(days=1)
FORCED = KeySplit(share=0, min_rows=2, sample_fraction=1.0)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Tables.load(spark, f"{data_root}/odd")


@pytest.mark.parametrize("split", [KeySplit(share=1), FORCED])
def test_care_episodes_equal_a_walk_through_each_patient(odd, split):
    stays = defaultdict(list)
    for s in odd.admissions.filter("admitted_at is not null").collect():
        stays[s.patient_id].append((s.admitted_at, s.admission_id, s.discharged_at))
    expected = []
    for patient, seq in stays.items():
        current = None
        for entry, stay, exit_ in sorted(seq, key=lambda s: s[:2]):
            end = max(entry, exit_ or entry)
            if current is None or entry >= current[3] + DAY:
                current = [patient, stay, entry, end, 0, False]
                expected.append(current)
            current[3:] = [max(current[3], end), current[4] + 1, current[5] or exit_ is None]
    found = care_episodes(odd.admissions, split=split).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, expected))


def test_bed_census_equals_a_count_by_day(odd):
    names = {s.specialty_id: s.specialty_name for s in odd.specialties.collect()}
    first, last = datetime(2024, 2, 1), datetime(2024, 4, 30)
    beds, open_ = Counter(), Counter()
    for s in odd.admissions.collect():
        day = first
        while s.admitted_at and day <= last and (s.discharged_at is None or s.discharged_at >= s.admitted_at):
            if s.admitted_at < day and (s.discharged_at is None or s.discharged_at >= day):
                (open_ if s.discharged_at is None else beds)[day.date(), names.get(s.specialty_id)] += 1
            day += DAY
    found = daily_bed_census(odd, first.date(), last.date()).collect()
    assert len({(r.day, r.specialty_name) for r in found}) == len(found)
    assert {(r.day, r.specialty_name): (r.stays, r.open_stays) for r in found} == {k: (beds[k], open_[k]) for k in beds.keys() | open_.keys()}


def _plain(name):
    kept = []
    for c in unicodedata.normalize("NFD", (name or "").lower()):
        if not (unicodedata.combining(c) and kept and kept[-1] in "abcdefghijklmnopqrstuvwxyz"):
            kept.append(c)
    return " ".join(unicodedata.normalize("NFC", "".join(kept)).split())


def _groups(patients):
    """Smallest reachable id by patient, by spreading labels until nothing changes."""
    matches = defaultdict(list)
    for p in patients:
        if p.tax_id is not None:
            matches[p.tax_id].append(p.patient_id)
        if _plain(p.name) and p.birth_date and _plain(p.mother_name):
            matches[_plain(p.name), p.birth_date, _plain(p.mother_name)].append(p.patient_id)
    label = {p.patient_id: p.patient_id for p in patients}
    changed = True
    while changed:
        changed = False
        for ids in matches.values():
            low = min(label[i] for i in ids)
            changed |= any(label[i] != low for i in ids)
            label.update((i, low) for i in ids)
    return label


def test_patient_record_groups_equal_spread_labels(spark, odd):
    rng, rows = random.Random(2), []
    born = datetime(1980, 1, 1).date()
    for k in range(300):  # a chain: each record shares its number with one neighbour and its names with the other
        rows.append((k, ["José  da Silva", "JOSE DA SILVA ", "josé da silva"][k % 3], k // 2, born + DAY * ((k + 1) // 2), "F", "Çelia\tÁvila" if k % 2 else "celia avila"))
    rows += [(1000 + k, None, 77_777, None, "M", " ") for k in range(400)]  # one very common number
    rows += [(2000 + k, rng.choice(["", " ", None]), None, born, None, "Ana") for k in range(20)]
    made = Tables.of(spark, patients=spark.createDataFrame(rows, odd.patients.schema))
    for t in (made, odd):
        label = _groups(t.patients.collect())
        sizes = Counter(label.values())
        found = {r.patient_id: (r.group_id, r.records) for r in patient_record_groups(t).collect()}
        assert found == {p: (low, sizes[low]) for p, low in label.items()}


def test_risk_ranks_readmitted_stays_higher_and_ignores_later_stays(spark, data_root):
    t = Tables.load(spark, f"{data_root}/sf0.01")
    scores = {r.admission_id: r for r in readmission_risk_scores(t).collect()}
    assert {k for k, r in scores.items() if r.readmitted} == {r.admission_id for r in early_readmissions(t.admissions).collect()}
    by_risk = sorted(scores.values(), key=lambda r: r.risk)
    ranks = defaultdict(list)
    for place, row in enumerate(by_risk):
        ranks[row.risk].append(place)
    placed = [sum(ranks[r.risk]) / len(ranks[r.risk]) for r in by_risk if r.readmitted]
    others = len(by_risk) - len(placed)
    assert (sum(placed) - len(placed) * (len(placed) - 1) / 2) / (len(placed) * others) >= 0.65

    until = datetime(2024, 6, 1)
    earlier = t.replace(admissions=t.admissions.filter(F.col("admitted_at") < F.lit(str(until)).cast("timestamp_ntz")).repartition(5))
    again = {r.admission_id: r.risk for r in readmission_risk_scores(earlier).collect()}
    assert again and all(scores[k].risk == risk for k, risk in again.items())


def test_risk_is_equal_without_stays_to_learn_from(spark, odd):
    late = odd.replace(admissions=odd.admissions.filter("admitted_at >= '2024-01-01'"))
    assert {r.risk for r in readmission_risk_scores(late).collect()} == {0.0}
    assert readmission_risk_scores(odd.replace(admissions=odd.admissions.limit(0))).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_hold_in_any_order_and_after_a_restart(spark, odd, seed):
    few = odd.admissions.filter("patient_id % 4 = 1")
    landing, log, checkpoint = (fresh_location(spark, name) for name in ("arrivals", "alerts", "alerts-checkpoint"))
    for part in few.randomSplit([1.0] * 3, seed):  # each part lands after the stream has stopped, then it starts again
        part.coalesce(2).write.mode("append").parquet(landing)
        arrivals = spark.readStream.schema(few.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        alert_feed(arrivals, log, checkpoint).trigger(availableNow=True).start().awaitTermination()
    recorded = {r.admission_id: r.recorded_at for r in few.collect()}
    expected = [
        (p.patient_id, p.admission_id, p.next_admission_id, p.gap_days, max(recorded[p.admission_id], recorded[p.next_admission_id]))
        for p in early_readmissions(few).collect()
    ]
    assert expected and sorted(map(tuple, current_alerts(spark, log).collect())) == sorted(expected)


def test_a_late_stay_withdraws_the_pair_it_falls_into(spark, odd):
    start = datetime(2024, 3, 1)
    rows = [(1, 9, start, start + DAY, 1, start), (2, 9, start + 6 * DAY, None, 1, start + 6 * DAY), (3, 9, start + 2 * DAY, start + 3 * DAY, 1, start + 40 * DAY)]
    landing, log, checkpoint = (fresh_location(spark, name) for name in ("arrivals", "alerts", "alerts-checkpoint"))
    held = []
    for batch in (rows[:2], rows[2:], rows[:1]):  # the last batch sends a row again
        spark.createDataFrame(batch, odd.admissions.schema).write.mode("append").parquet(landing)
        arrivals = spark.readStream.schema(odd.admissions.schema).parquet(landing)
        alert_feed(arrivals, log, checkpoint, Period("2024-01-01", "2024-12-31")).trigger(availableNow=True).start().awaitTermination()
        held.append(sorted((r.admission_id, r.next_admission_id, r.gap_days) for r in current_alerts(spark, log).collect()))
    assert held == [[(1, 2, 5)], [(1, 3, 1), (3, 2, 3)], [(1, 3, 1), (3, 2, 3)]]


def test_alerts_follow_many_patients_at_once(spark, odd):
    start = datetime(2024, 3, 1)
    rows = [(2 * p + k, p, start + 5 * k * DAY, start + (5 * k + 1) * DAY, 1, start) for p in range(3000) for k in range(2)]
    landing, log, checkpoint = (fresh_location(spark, name) for name in ("arrivals", "alerts", "alerts-checkpoint"))
    spark.createDataFrame(rows, odd.admissions.schema).write.parquet(landing)
    arrivals = spark.readStream.schema(odd.admissions.schema).parquet(landing)
    query = alert_feed(arrivals, log, checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    assert {(r.patient_id, r.admission_id, r.gap_days) for r in current_alerts(spark, log).collect()} == {(p, 2 * p, 4) for p in range(3000)}
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 1024
