"""The summary feed: late and corrected admission rows land as files and the stored summary follows."""

from pyspark.sql import functions as F

from staywise import Tables
from staywise.operators.diagnoses import admission_summary
from staywise.plans import stored
from staywise.sources.storage import fresh_location
from staywise.streaming.summary_feed import apply_arrivals, summary_feed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


def test_apply_arrivals_latest_row_wins(spark):
    base = spark.createDataFrame(
        [(1, 1, "2024-01-01 00:00:00", None, 1, "2024-01-01 00:00:00"),
         (2, 1, "2024-02-01 00:00:00", None, 1, "2024-02-01 00:00:00")],
        "admission_id bigint, patient_id bigint, admitted_at string, discharged_at string, specialty_id bigint, "
        "recorded_at string",
    )
    cast = [F.col(c).cast("timestamp_ntz").alias(c) if c.endswith("_at") else F.col(c) for c in base.columns]
    base = base.select(*cast)
    landed = base.filter("admission_id = 2").withColumn("discharged_at", F.col("admitted_at") + F.expr("INTERVAL 2 DAYS"))
    landed = landed.withColumn("recorded_at", F.col("recorded_at") + F.expr("INTERVAL 30 DAYS"))
    late = landed.withColumn("admission_id", F.lit(3).cast("bigint"))
    got = {r.admission_id: r.discharged_at for r in apply_arrivals(base, landed.unionByName(late)).collect()}
    assert got[1] is None and got[2] is not None and got[3] is not None and len(got) == 3


def test_feed_catches_up_with_landed_files(spark, data_root):
    full = Tables.load(spark, f"{data_root}/sf0.001")
    landing = fresh_location(spark, "landing")
    location = fresh_location(spark, "summary-feed")
    checkpoint = fresh_location(spark, "summary-feed-checkpoint")
    base = full.replace(admissions=full.admissions.filter(F.col("admission_id") % 10 != 3))
    stored.materialize_admission_summary(base, location)
    full.admissions.filter(F.col("admission_id") % 10 == 3).write.parquet(f"{landing}/batch-1")

    query = summary_feed(base, landing, location, checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(300)
    assert _rows(stored.read_summary(full, location)) == _rows(admission_summary(full))
