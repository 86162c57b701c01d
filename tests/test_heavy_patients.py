"""Splitting heavy patients by entry hour must not change any result.

The split path only runs for patients with very many stays, which the sample
tables do not have at default settings; these tests force it (every patient
with two or more stays is split) and compare with the plain per-patient window
and with a Python model of the sequence.
"""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staywise import Tables
from staywise.functions.periods import Period
from staywise.operators import episodes
from staywise.operators.sequence import KeySplit, hot_keys

FORCED = KeySplit(share=0, min_rows=2, sample_fraction=1.0)
NONE = KeySplit(share=1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def test_split_matches_plain_window(spark, data_root):
    t = Tables.load(spark, f"{data_root}/odd")
    assert len(hot_keys(episodes.stays_in_period(t.admissions), "patient_id", FORCED)) > 100
    for fn in (episodes.next_admission, episodes.readmission_chains, episodes.readmission_funnel):
        assert _rows(fn(t.admissions, split=FORCED)) == _rows(fn(t.admissions, split=NONE))


def test_every_patient_over_the_share_is_split(spark):
    stays = spark.range(40_000).selectExpr("if(id % 2 = 0, id, id % 800) as patient_id")
    found = hot_keys(stays, "patient_id", KeySplit(share=0.001, min_rows=10, sample_fraction=1.0))
    assert sorted(found) == list(range(1, 800, 2))


def _model(stays, period):
    """Next stay per stay in the period, by sorting each patient's stays in Python."""
    kept = [s for s in stays if s[2] is not None and period[0] <= s[2] <= period[1]]
    out = {}
    by_patient = {}
    for s in kept:
        by_patient.setdefault(s[1], []).append(s)
    for seq in by_patient.values():
        seq.sort(key=lambda s: (s[2], s[0]))
        for a, b in zip(seq, seq[1:] + [None]):
            out[a[0]] = None if b is None else b[0]
    return out


BASE = datetime(2024, 1, 1)
stay = st.tuples(
    st.integers(1, 4),  # patient
    st.integers(-3, 40),  # entry hour offset from 2024-01-01 (some before the period)
    st.sampled_from([0, 8 * 60, 23 * 60 + 59]),  # entry minute of day
    st.one_of(st.none(), st.integers(-2 * 24 * 60, 20 * 24 * 60)),  # length in minutes; NULL = open
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stay, min_size=1, max_size=40))
def test_split_sequence_matches_model(spark, raw):
    stays = []
    for i, (p, day, minute, length) in enumerate(raw, start=1):
        admitted = BASE + timedelta(days=day, minutes=minute)
        discharged = None if length is None else admitted + timedelta(minutes=length)
        stays.append((i, p, admitted, discharged, 1, admitted))
    df = spark.createDataFrame(
        stays,
        "admission_id bigint, patient_id bigint, admitted_at timestamp_ntz, discharged_at timestamp_ntz, "
        "specialty_id bigint, recorded_at timestamp_ntz",
    )
    period = Period("2024-01-01 00:00:00", "2024-02-05 00:00:00")
    want = _model(stays, (datetime(2024, 1, 1), datetime(2024, 2, 5)))
    for split in (FORCED, NONE):
        got = {r.admission_id: r.next_admission_id for r in episodes.next_admission(df, period, split).collect()}
        assert got == want
    forced = _rows(episodes.readmission_chains(df, period, split=FORCED))
    plain = _rows(episodes.readmission_chains(df, period, split=NONE))
    assert forced == plain
    links = sum(r[3] - 1 for r in plain)
    assert links == episodes.early_readmissions(df, period, split=NONE).count()
    assert df.filter(F.col("admitted_at").isNull()).count() == 0
