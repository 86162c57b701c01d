"""Ready-to-run jobs: each takes a Spark session and a folder of the extract's Parquet tables.

Every job reads the tables it needs through :class:`staywise.sources.tables.Tables`
(which checks their schemas) and returns the report as a lazy DataFrame with
default parameters: period 2024-01-01 00:00 to 2024-12-31 00:00, gap of 1 to
15 days, age bands on today's date. Jobs that store tables write to a new
folder under the session's ``spark.checkpoint.dir``. Jobs that show
pseudonyms use the secret in the session setting
``spark.staywise.pseudonymSecret`` and fail when it is unset.

Call the functions of :mod:`staywise.plans` directly to pass other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .operators import diagnoses as dx
from .operators import episodes
from .plans import diagnoses as dxp
from .plans import capacity, comparison, patients, publication, quality, readmissions, records, risk, stored
from .sources.storage import fresh_location
from .sources.tables import ADMISSIONS, Tables
from .streaming.readmission_alerts import alert_feed, current_alerts

SECRET_SETTING = "spark.staywise.pseudonymSecret"
EXAMPLE_CODES = ["I10", "E11"]


def session_secret(spark: SparkSession) -> str:
    """The pseudonym secret that the session was given; there is no default."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        raise ValueError(f"set {SECRET_SETTING} to the secret that pseudonyms are made with")
    return secret


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.load(spark, tables_dir)


def next_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.next_admission(_t(spark, tables_dir).admissions)


def early_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.early_readmissions(_t(spark, tables_dir).admissions)


def readmission_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.readmission_funnel(_t(spark, tables_dir).admissions)


def readmission_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.readmission_gap_histogram(_t(spark, tables_dir).admissions)


def overlapping_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.overlapping_admissions(_t(spark, tables_dir).admissions)


def readmission_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.readmission_chains(_t(spark, tables_dir).admissions)


def diagnosis_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dx.diagnosis_summary(_t(spark, tables_dir))


def admission_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dx.admission_summary(_t(spark, tables_dir))


def admission_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dx.admission_specialty(_t(spark, tables_dir))


def principal_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dx.principal_diagnoses(_t(spark, tables_dir))


def admission_code_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dx.admission_code_arrays(_t(spark, tables_dir))


def codes_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dx.codes_in_list(_t(spark, tables_dir), EXAMPLE_CODES)


def readmission_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.readmission_detail(_t(spark, tables_dir))


def public_readmission_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.public_readmission_view(_t(spark, tables_dir))


def internal_readmission_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.internal_readmission_view(_t(spark, tables_dir), session_secret(spark))


def authorized_readmission_view(spark: SparkSession, tables_dir: str, authorized: bool = False) -> DataFrame:
    """The view with mothers' names; refused unless the caller states ``authorized=True``."""
    return readmissions.authorized_readmission_view(_t(spark, tables_dir), session_secret(spark), authorized=authorized)


def readmissions_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.readmissions_by_specialty(_t(spark, tables_dir))


def readmission_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.readmission_diagnoses(_t(spark, tables_dir))


def multiple_principal_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.multiple_principal_diagnoses(_t(spark, tables_dir))


def readmissions_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.readmissions_monthly(_t(spark, tables_dir))


def readmissions_by_age_band_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.readmissions_by_age_band_sex(_t(spark, tables_dir))


def readmission_rate_by_age_band_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.readmission_rate_by_age_band_sex(_t(spark, tables_dir))


def specialty_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.specialty_transitions(_t(spark, tables_dir))


def repeat_readmitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.repeat_readmitters(_t(spark, tables_dir))


def same_principal_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.same_principal_readmissions(_t(spark, tables_dir))


def principal_code_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.principal_code_transitions(_t(spark, tables_dir))


def readmission_rate_by_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.readmission_rate_by_diagnosis(_t(spark, tables_dir))


def readmission_rate_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.readmission_rate_by_specialty(_t(spark, tables_dir))


def patient_stay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.patient_stay_counts(_t(spark, tables_dir))


def unknown_patient_readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readmissions.unknown_patient_readmissions(_t(spark, tables_dir))


def top_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.top_diagnoses(_t(spark, tables_dir))


def top_secondary_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.top_secondary_diagnoses(_t(spark, tables_dir))


def top_diagnoses_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.top_diagnoses_monthly(_t(spark, tables_dir))


def diagnosis_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.diagnosis_monthly_counts(_t(spark, tables_dir))


def top_diagnoses_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.top_diagnoses_by_specialty(_t(spark, tables_dir))


def top_diagnoses_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.top_diagnoses_by_age_band(_t(spark, tables_dir))


def specialty_code_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.specialty_code_match(_t(spark, tables_dir))


def secondary_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.secondary_count_distribution(_t(spark, tables_dir))


def monthly_admissions_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.monthly_admissions_by_specialty(_t(spark, tables_dir))


def length_of_stay_by_specialty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.length_of_stay_by_specialty(_t(spark, tables_dir))


def comorbidities_of_leading_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.comorbidities_of_leading_diagnoses(_t(spark, tables_dir))


def age_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dxp.age_band_distribution(_t(spark, tables_dir))


def diagnosis_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.diagnosis_code_conflicts(_t(spark, tables_dir))


def admissions_without_principal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.admissions_without_principal(_t(spark, tables_dir))


def open_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.open_admissions(_t(spark, tables_dir))


def shared_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_tax_ids(_t(spark, tables_dir))


def patients_sharing_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.patients_sharing_tax_ids(_t(spark, tables_dir))


def repeated_stay_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_stay_registrations(_t(spark, tables_dir))


def orphan_diagnosis_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_diagnosis_links(_t(spark, tables_dir))


def duplicate_stay_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_stay_registrations(_t(spark, tables_dir))


def discharge_before_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.discharge_before_admission(_t(spark, tables_dir))


def unknown_specialty_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_specialty_admissions(_t(spark, tables_dir))


def input_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.input_validation_report(_t(spark, tables_dir))


def masked_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.masked_names(_t(spark, tables_dir))


def masked_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.masked_tax_ids(_t(spark, tables_dir))


def patient_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.patient_age_bands(_t(spark, tables_dir))


def patient_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.patient_pseudonyms(_t(spark, tables_dir), session_secret(spark))


def deidentified_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.deidentified_patients(_t(spark, tables_dir), session_secret(spark))


def materialize_admission_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.materialize_admission_summary(_t(spark, tables_dir), fresh_location(spark, "admission-summary"))


def admissions_month_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.admissions_month_layout(_t(spark, tables_dir), fresh_location(spark, "admissions-by-month"))


def readmission_detail_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.readmission_detail_export(_t(spark, tables_dir), fresh_location(spark, "readmission-detail"))


def readmission_detail_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    location = fresh_location(spark, "admissions-by-month")
    stored.store_admissions_by_month(t, location)
    return stored.readmission_detail_by_period(t, location)


def care_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episodes.care_episodes(_t(spark, tables_dir).admissions)


def daily_bed_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.daily_bed_census(_t(spark, tables_dir))


def patient_record_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.patient_record_groups(_t(spark, tables_dir))


def readmission_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.readmission_risk_scores(_t(spark, tables_dir))


def readmission_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the admissions table as a stream until all of it has been read; return the alerts that then hold."""
    # A pattern, since a stream takes a plain path for a folder, and the table may be a single file.
    arrivals = spark.readStream.schema(ADMISSIONS).parquet(f"{tables_dir}/admissions.parque[t]")
    log, checkpoint = fresh_location(spark, "readmission-alerts"), fresh_location(spark, "readmission-alerts-checkpoint")
    alert_feed(arrivals, log, checkpoint).trigger(availableNow=True).start().awaitTermination()
    return current_alerts(spark, log)


def diagnosis_links_month_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.diagnosis_links_month_layout(_t(spark, tables_dir), fresh_location(spark, "diagnosis-links-by-month"))


def consolidated_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.consolidated_admissions(_t(spark, tables_dir), fresh_location(spark, "consolidated"))


def reidentification_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.reidentification_risk(_t(spark, tables_dir))


def standardized_readmission_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparison.standardized_readmission_ratio(_t(spark, tables_dir))


def dashboard_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publication.dashboard_publication(_t(spark, tables_dir), fresh_location(spark, "dashboards"))
