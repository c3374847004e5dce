"""One entry function per job. Each takes ``(spark, data_dir)``, where ``data_dir``
holds the delivered tables as ``<name>.parquet``, and returns a DataFrame.

Jobs that the reporting chain persists (clean tables, star tables, report
sheets) write under :func:`careflow.session.dataset_root` and return what they
read back, which also cuts the lineage for everything downstream.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.plans import (
    census_merge, cleaning, double_counts, exports, feed_quarantine, feeds, los, no_show, occupancy, quality, readmission, star,
)
from careflow.sources import manifest as manifest_source
from careflow.session import dataset_root, materialized, prepare

from careflow.sources.extracts import parse_csv_files, read_extract
from careflow.sources.tables import read_table, table_exists, write_report, write_table

log = logging.getLogger("careflow")


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_extract(spark, data_dir, name)


def _clean_appt(spark, data_dir) -> DataFrame:
    return cleaning.clean_appointments(_raw(spark, data_dir, "appointments")).table


def _clean_adm(spark, data_dir) -> DataFrame:
    return cleaning.clean_admissions(_raw(spark, data_dir, "admissions")).table


def _conformed(spark, data_dir) -> DataFrame:
    return cleaning.conform_admissions(_clean_adm(spark, data_dir))


def _valid(spark, data_dir) -> DataFrame:
    return cleaning.valid_stays(_conformed(spark, data_dir))


def _persist_clean(spark, data_dir, name, result: cleaning.CleanResult) -> DataFrame:
    root = dataset_root(spark, data_dir)
    path = f"{root}/processed/{name}"
    write_table(result.table, path)
    table = read_table(spark, path)
    removed = result.input_rows.count() - table.count()
    report = spark.createDataFrame([(name, removed)], "table_name string, rows_removed long")
    write_table(report, f"{root}/processed/_cleaning_report/{name}")
    log.info("%s: %d repeated rows removed", name, removed)
    return table


# ------------------------------------------------------------------ cleaning


def clean_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean appointments, replace the stored clean table, and return it."""
    result = cleaning.clean_appointments(_raw(spark, data_dir, "appointments"))
    return _persist_clean(spark, data_dir, "clean_appointments", result)


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean admissions, replace the stored clean table, and return it."""
    result = cleaning.clean_admissions(_raw(spark, data_dir, "admissions"))
    return _persist_clean(spark, data_dir, "clean_admissions", result)


def _csv_extract(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return parse_csv_files(_raw(spark, data_dir, "extract_files").where(F.col("source") == source))


def clean_csv_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean appointments straight from whole headed CSV files, replace the stored table, and return it."""
    rows = _csv_extract(spark, data_dir, "appointments")
    rows = rows.withColumn("appointmentid", F.expr("try_cast(trim(appointmentid) AS bigint)"))
    return _persist_clean(spark, data_dir, "clean_csv_appointments", cleaning.clean_appointments(rows))


def clean_csv_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean admissions straight from whole headed CSV files, replace the stored table, and return it."""
    rows = _csv_extract(spark, data_dir, "admissions").withColumn("sno", F.expr("try_cast(trim(sno) AS bigint)"))
    return _persist_clean(spark, data_dir, "clean_csv_admissions", cleaning.clean_admissions(rows))


def stored_clean_tables(spark: SparkSession, data_dir: str, refresh: bool = True) -> tuple[DataFrame, DataFrame]:
    """The persisted clean tables, rebuilt first unless ``refresh`` is False and they exist."""
    root = dataset_root(spark, data_dir)
    paths = [f"{root}/processed/clean_appointments", f"{root}/processed/clean_admissions"]
    if refresh or not all(table_exists(spark, p) for p in paths):
        return clean_appointments(spark, data_dir), clean_admissions(spark, data_dir)
    return read_table(spark, paths[0]), read_table(spark, paths[1])


def conform_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir)


def readmission_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of discharges followed by another admission of the patient within 30 days, by admission type."""
    return readmission.readmission_rates(_clean_adm(spark, data_dir))


def admission_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined admissions to separate tables; return the quarantine list."""
    clean = _clean_adm(spark, data_dir)
    valid, quarantined = cleaning.split_admissions(clean)
    root = dataset_root(spark, data_dir)
    write_table(valid, f"{root}/validated/admissions_valid")
    write_table(quarantined, f"{root}/validated/admissions_quarantine")
    return read_table(spark, f"{root}/validated/admissions_quarantine").select("sno", "source_file", "reasons")


def appointment_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.appointment_parse_problems(_raw(spark, data_dir, "appointments"))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.date_format_profile(_raw(spark, data_dir, "admissions"))


def duplicate_appointment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_key_report(_raw(spark, data_dir, "appointments"))


def header_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised header names per delivered column; fails after writing the report on a clash."""
    schemas = {name: _raw(spark, data_dir, name).columns for name in ("appointments", "admissions")}
    report = quality.header_report(spark, schemas)
    clashes = [(r["source"], r["raw_name"], r["name"]) for r in report.where("clash").collect()]
    if clashes:
        root = dataset_root(spark, data_dir)
        write_table(report, f"{root}/reports/quality/header_normalization")
        raise ValueError(f"headers collide after normalisation: {clashes}")
    return report


# ----------------------------------------------------------------- occupancy


def daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.daily_net_flow(_clean_adm(spark, data_dir))


def occupancy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.occupancy_series(_conformed(spark, data_dir))


def occupancy_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.occupancy_series(_conformed(spark, data_dir), by_type=True)


def occupancy_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.occupancy_moving_average(occupancy_series(spark, data_dir))


def _series(spark, data_dir, by_type: bool = False) -> DataFrame:
    """The daily series (one row per day and type), stored once for jobs that read it repeatedly."""
    return materialized(occupancy.occupancy_series(_conformed(spark, data_dir), by_type=by_type))


def _forecast_report(spark, data_dir, sheet: str, frame: DataFrame) -> DataFrame:
    root = dataset_root(spark, data_dir)
    write_report({sheet: frame}, f"{root}/reports", "forecast")
    return read_table(spark, f"{root}/reports/forecast/{sheet}")


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = occupancy.occupancy_forecast(_series(spark, data_dir))
    return _forecast_report(spark, data_dir, "actual_vs_forecast", frame)


def occupancy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = occupancy.occupancy_backtest(_series(spark, data_dir))
    return _forecast_report(spark, data_dir, "backtest", frame)


def occupancy_forecast_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.occupancy_forecast(_series(spark, data_dir, by_type=True), keys=["admission_type"])


def occupancy_backtest_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.occupancy_backtest(_series(spark, data_dir, by_type=True), keys=["admission_type"])


# ------------------------------------------------------------ length of stay


def los_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOS statistics by age band, admission type and outcome; also written as three report sheets."""
    summary = los.summary_by_groupings(_valid(spark, data_dir))
    root = dataset_root(spark, data_dir)
    write_table(summary, f"{root}/reports/los/_summary")
    stored = read_table(spark, f"{root}/reports/los/_summary")
    write_report(
        {g: stored.where(F.col("grouping") == g) for g in ("age_band", "admission_type", "outcome")},
        f"{root}/reports",
        "los",
    )
    return stored


def los_percentile_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return los.percentile_cap(_valid(spark, data_dir))


def los_density(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = materialized(_valid(spark, data_dir))
    return los.capped_density(valid, los.cap_value(valid))


def approx_los_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return los.approx_quantiles_by_type(_valid(spark, data_dir))


# --------------------------------------------------------------------- star


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_patient(_clean_appt(spark, data_dir), _clean_adm(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(_clean_appt(spark, data_dir), _clean_adm(spark, data_dir))


def dim_date_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date_dense(_clean_appt(spark, data_dir), _clean_adm(spark, data_dir))


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_department(_clean_appt(spark, data_dir))


def fact_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    appt = materialized(_clean_appt(spark, data_dir))
    return star.fact_appointments(appt, star.dim_department(appt))


def fact_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_admissions(_clean_adm(spark, data_dir))


def fact_discharges(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_discharges(_clean_adm(spark, data_dir))


def fact_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_daily_census(_clean_adm(spark, data_dir))


def census_double_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied beds per day that are counted for patients who already occupy one."""
    return double_counts.census_double_counts(_clean_adm(spark, data_dir))


def star_incremental_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the admissions not loaded yet into the stored census, by month; return it with each day's last change."""
    path = f"{dataset_root(spark, data_dir)}/star/census_by_month"
    return census_merge.merge_new_months(spark, _raw(spark, data_dir, "admissions"), path)


def monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.monthly_occupancy(fact_daily_census(spark, data_dir))


def avg_los_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.avg_los_by_type(_clean_adm(spark, data_dir), "type_of_admission_emergency_opd", "final_los")


def build_and_store_star(spark: SparkSession, data_dir: str, refresh_clean: bool = True) -> dict[str, DataFrame]:
    """Build the seven star tables from the persisted clean tables and replace the stored ones."""
    appointments, admissions = stored_clean_tables(spark, data_dir, refresh=refresh_clean)
    root = dataset_root(spark, data_dir)
    stored = {}
    for name, frame in star.build_star(appointments, admissions).items():
        write_table(frame, f"{root}/star/{name}")
        stored[name] = read_table(spark, f"{root}/star/{name}")
    return stored


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the star; one row per table with its row count."""
    tables = build_and_store_star(spark, data_dir)
    counts = [(name, tables[name].count()) for name in star.STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows long")


def schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of the stored star tables, written to the star report."""
    catalog = star.schema_catalog(build_and_store_star(spark, data_dir))
    root = dataset_root(spark, data_dir)
    write_report({"schema_catalog": catalog}, f"{root}/reports", "star")
    return read_table(spark, f"{root}/reports/star/schema_catalog")


def star_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.orphan_keys(build_and_store_star(spark, data_dir))


def raw_star_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark answers from the clean tables next to those from the stored star."""
    tables = build_and_store_star(spark, data_dir)
    clean = read_table(spark, f"{dataset_root(spark, data_dir)}/processed/clean_admissions")
    return star.raw_star_agreement(clean, tables["FactDailyCensus"], tables["FactAdmissions"])


def kpi_bed_occupancy(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    appt, adm = _clean_appt(spark, data_dir), materialized(_clean_adm(spark, data_dir))
    return star.kpi_bed_occupancy(star.fact_daily_census(adm), star.dim_date_dense(appt, adm), period)


def kpi_average_los(spark: SparkSession, data_dir: str, period: str = "month", by_gender: bool = False) -> DataFrame:
    appt, adm = _clean_appt(spark, data_dir), _clean_adm(spark, data_dir)
    patients = star.dim_patient(appt, adm) if by_gender else None
    return star.kpi_average_los(star.fact_admissions(adm), patients, period, by_gender)


def kpi_admission_volume(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    return star.kpi_admission_volume(star.fact_admissions(_clean_adm(spark, data_dir)), period)


def kpi_discharge_volume(spark: SparkSession, data_dir: str, period: str = "month", by_outcome: bool = False) -> DataFrame:
    return star.kpi_discharge_volume(star.fact_discharges(_clean_adm(spark, data_dir)), period, by_outcome)


def kpi_no_show_rate(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    appt = materialized(_clean_appt(spark, data_dir))
    departments = materialized(star.dim_department(appt))
    return star.kpi_no_show_rate(star.fact_appointments(appt, departments), departments, period)


def patient_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    appt, adm = materialized(_clean_appt(spark, data_dir)), materialized(_clean_adm(spark, data_dir))
    departments = star.dim_department(appt)
    return star.patient_activity(
        star.dim_patient(appt, adm), star.fact_appointments(appt, departments), star.fact_admissions(adm)
    )


def approx_distinct_patients_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients per appointment month (HyperLogLog++, 0.5% relative error)."""
    from careflow.functions.dates import utc_day

    appt = _clean_appt(spark, data_dir).where(F.col("appointmentday").isNotNull())
    return appt.groupBy(F.trunc(utc_day(F.col("appointmentday")), "month").alias("month_start")).agg(
        F.approx_count_distinct("patientid", 0.005).cast("long").alias("distinct_patients")
    )


# ------------------------------------------------------------------ quality


def _before_and_after(spark, data_dir) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Raw and clean appointments, raw and clean admissions."""
    appointments, admissions = _raw(spark, data_dir, "appointments"), _raw(spark, data_dir, "admissions")
    return (
        appointments, materialized(cleaning.clean_appointments(appointments).table),
        admissions, materialized(cleaning.clean_admissions(admissions).table),
    )


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before-and-after audit of both sources, written to the quality report."""
    audit = quality.quality_audit(*_before_and_after(spark, data_dir))
    root = dataset_root(spark, data_dir)
    write_report({"quality_audit": audit}, f"{root}/reports", "quality")
    return read_table(spark, f"{root}/reports/quality/quality_audit")


def missingness_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missingness_matrix(quality.missing_audit(*_before_and_after(spark, data_dir)))


def column_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_missing_columns(
        {"appointments": _clean_appt(spark, data_dir), "admissions": _clean_adm(spark, data_dir)}
    )


def field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued fields with their non-null counts, written to the quality report."""
    catalog = _raw(spark, data_dir, "field_catalog")
    mapping = quality.field_mapping(
        catalog, {"appointments": _clean_appt(spark, data_dir), "admissions": _clean_adm(spark, data_dir)}
    )
    root = dataset_root(spark, data_dir)
    write_report({"field_mapping": mapping}, f"{root}/reports", "quality")
    return read_table(spark, f"{root}/reports/quality/field_mapping")


# ----------------------------------------------------------------- no-show


def _model_frame(spark, data_dir):
    return no_show.model_frame(materialized(_clean_appt(spark, data_dir)))


def no_show_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort no-show rates, written to the no-show report."""
    rates = no_show.cohort_rates(_clean_appt(spark, data_dir))
    root = dataset_root(spark, data_dir)
    write_report({"cohort_rates": rates}, f"{root}/reports", "no_show")
    return read_table(spark, f"{root}/reports/no_show/cohort_rates")


def waiting_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_show.waiting_days_histogram(_clean_appt(spark, data_dir))


def no_show_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows; the per-reason counts of dropped rows go to the no-show report."""
    frame = _model_frame(spark, data_dir)
    root = dataset_root(spark, data_dir)
    write_report({"model_rows_dropped": frame.dropped}, f"{root}/reports", "no_show")
    return frame.rows


def no_show_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_show.train_test_split(_model_frame(spark, data_dir))


def no_show_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_show.design_matrix_long(_model_frame(spark, data_dir))


def no_show_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, odds ratios and Wald intervals, written to the no-show report."""
    table = no_show.coefficient_table(_model_frame(spark, data_dir))
    root = dataset_root(spark, data_dir)
    write_report({"coefficients": table}, f"{root}/reports", "no_show")
    return read_table(spark, f"{root}/reports/no_show/coefficients")


def _scored(spark, data_dir, frame: no_show.ModelFrame | None = None) -> DataFrame:
    """Scores of every model row. The model rows and the split are stored first,
    so the iterative fit reads a table instead of recomputing the cleaning."""
    root = dataset_root(spark, data_dir)
    frame = frame or _model_frame(spark, data_dir)
    write_table(frame.rows, f"{root}/model/no_show_rows")
    frame.rows = read_table(spark, f"{root}/model/no_show_rows")
    write_table(no_show.split_rows(frame), f"{root}/model/no_show_split")
    split = read_table(spark, f"{root}/model/no_show_split")
    write_table(no_show.score_rows(frame, split), f"{root}/model/no_show_scores")
    return read_table(spark, f"{root}/model/no_show_scores")


def no_show_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir)


def no_show_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics on the test split and on all rows, written to the no-show report."""
    metrics = no_show.evaluation(_scored(spark, data_dir))
    root = dataset_root(spark, data_dir)
    write_report({"evaluation": metrics}, f"{root}/reports", "no_show")
    return read_table(spark, f"{root}/reports/no_show/evaluation")


def no_show_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three sheets of the no-show report; one row per sheet with its rows, as read back."""
    clean = materialized(_clean_appt(spark, data_dir))
    frame = no_show.model_frame(clean)
    metrics = no_show.evaluation(_scored(spark, data_dir, frame)).where("scope = 'all'")
    sheets = {
        "Coefficients_OR_CI": no_show.coefficient_table(frame),
        "Threshold_Metrics": metrics.unpivot([], ["accuracy", "precision", "recall"], "metric", "value"),
        "NoShow_By_Cohort": no_show.cohort_rates(clean),
    }
    written = write_report(sheets, f"{dataset_root(spark, data_dir)}/reports", "no_show_report")
    return spark.createDataFrame([(sheet, rows) for _, sheet, rows in written], "sheet string, rows long")


def no_show_forecast_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed visits to expect per clinic on the latest 14 days, by a model of the visits before."""
    return no_show.forecast_by_clinic(materialized(_clean_appt(spark, data_dir)))


def no_show_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far later corrections of the status would move the monthly no-show rate."""
    return cleaning.no_show_restatement(_raw(spark, data_dir, "appointments"))


def no_show_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return no_show.roc_curve(_scored(spark, data_dir))


# --------------------------------------------------------------------- feeds


def feed_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_csv_parse(_raw(spark, data_dir, "feed_lines"))


def feed_admissions_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.conform_feed(_raw(spark, data_dir, "feed_lines"))


def feed_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file validation; files with width errors are written to a quarantine list."""
    profile = feeds.file_profile(_raw(spark, data_dir, "feed_lines"))
    root = dataset_root(spark, data_dir)
    write_table(profile, f"{root}/feeds/file_profile")
    stored = read_table(spark, f"{root}/feeds/file_profile")
    write_table(stored.where(F.col("width_errors") > 0), f"{root}/feeds/quarantined_files")
    return stored


def feed_quarantine_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed files of all units whose lines match their header; list the others as quarantined."""
    lines = _raw(spark, data_dir, "feed_lines").unionByName(_raw(spark, data_dir, "partner_feed_lines"))
    return feed_quarantine.ingest_sound_files(spark, lines, f"{dataset_root(spark, data_dir)}/feeds/sound")


# ---------------------------------------------------------- ingest and export


APPOINTMENT_SCAN_ORDER = ["extracted_at", "source_file", "line_no"]
ADMISSION_SCAN_ORDER = ["extracted_at", "sno"]


def ingest_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshots of both extracts with their scan position; rows and columns per source."""
    root = dataset_root(spark, data_dir)
    rows = []
    for source, order in (("appointments", APPOINTMENT_SCAN_ORDER), ("admissions", ADMISSION_SCAN_ORDER)):
        raw = _raw(spark, data_dir, source)
        snapshot = exports.raw_snapshot(raw, order, f"{root}/raw/{source}")
        rows.append((source, snapshot.count(), len(raw.columns)))
    return spark.createDataFrame(rows, "source string, rows_raw long, columns_raw int")


def table_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    appointments, admissions = stored_clean_tables(spark, data_dir)
    root = dataset_root(spark, data_dir)
    return exports.export_roundtrip(
        {"clean_appointments": appointments, "clean_admissions": admissions}, f"{root}/processed/export"
    )


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    sample = exports.seeded_appointment_sample(_clean_appt(spark, data_dir), n, seed)
    return sample.select("patientid", "appointmentid", "scheduledday", "appointmentday", "waitingdays", "no_show_flag")


def cleaning_scalability_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.cleaning_benchmark(spark, _raw(spark, data_dir, "appointments"))


def artifact_manifest(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """SHA-256 manifest of the report files, written to the provenance report.

    Without a ``run_id`` the id is derived from the files themselves, so a rerun
    over the same files records the same id.
    """
    files = _raw(spark, data_dir, "report_files")
    run_id = run_id or manifest_source.content_run_id(files)
    table = manifest_source.manifest(files, run_id)
    root = dataset_root(spark, data_dir)
    write_report({"manifest": table}, f"{root}/reports", "provenance")
    return read_table(spark, f"{root}/reports/provenance/manifest")


# ------------------------------------------------------------- report bundles


def report_bundles(spark: SparkSession, data_dir: str, refresh: bool = True) -> dict[str, dict[str, DataFrame]]:
    """The five report groups as named bundles of lazily built tables.

    Unless ``refresh`` is False, the delivered tables are cleaned again and stored tables of earlier runs are not used.
    """
    appt, adm = stored_clean_tables(spark, data_dir, refresh)
    raw_appt, raw_adm = _raw(spark, data_dir, "appointments"), _raw(spark, data_dir, "admissions")
    audit = materialized(quality.quality_audit(raw_appt, appt, raw_adm, adm))
    tables = {"appointments": appt, "admissions": adm}
    frame = no_show.model_frame(appt)
    conformed = cleaning.conform_admissions(adm)
    valid = cleaning.valid_stays(conformed)
    series = materialized(occupancy.occupancy_series(conformed))
    star_root = f"{dataset_root(spark, data_dir)}/star"
    usable = not refresh and all(table_exists(spark, f"{star_root}/{n}") for n in star.STAR_TABLES)
    if usable:
        stored_star = {n: read_table(spark, f"{star_root}/{n}") for n in star.STAR_TABLES}
    else:
        stored_star = {n: materialized(frame) for n, frame in star.build_star(appt, adm).items()}
    return {
        "quality": {
            "quality_audit": audit,
            "missingness_matrix": quality.missingness_matrix(audit),
            "column_missingness": quality.top_missing_columns(tables),
            "field_mapping": quality.field_mapping(_raw(spark, data_dir, "field_catalog"), tables),
        },
        "no_show": {
            "cohort_rates": no_show.cohort_rates(appt),
            "waiting_days_histogram": no_show.waiting_days_histogram(appt),
            "model_rows_dropped": frame.dropped,
            "coefficients": no_show.coefficient_table(frame),
            "evaluation": no_show.evaluation(_scored(spark, data_dir, frame)),
        },
        "star": {
            "schema_catalog": star.schema_catalog(stored_star),
            "orphan_keys": star.orphan_keys(stored_star),
            "raw_star_agreement": star.raw_star_agreement(
                adm, stored_star["FactDailyCensus"], stored_star["FactAdmissions"]
            ),
        },
        "los": {
            "summary": los.summary_by_groupings(valid),
            "percentile_cap": los.percentile_cap(valid),
            "density": los.capped_density(valid, los.cap_value(valid)),
        },
        "forecast": {
            "actual_vs_forecast": occupancy.occupancy_forecast(series),
            "backtest": occupancy.occupancy_backtest(series),
        },
    }


def report_bundle_export(spark: SparkSession, data_dir: str, refresh: bool = True) -> DataFrame:
    """Write every report group as a folder of tables, from the tables as delivered now; one row per sheet with its rows."""
    root = f"{dataset_root(spark, data_dir)}/reports"
    written = []
    for report, bundle in report_bundles(spark, data_dir, refresh).items():
        written += write_report(bundle, root, report)
    return spark.createDataFrame(written, "report string, sheet string, rows long")


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean, build the star, write the five report groups, then the manifest."""
    steps = []
    for row in ingest_raw_extracts(spark, data_dir).collect():
        steps.append(("ingest", row["source"], row["rows_raw"]))
    appointments, admissions = stored_clean_tables(spark, data_dir, refresh=True)
    steps += [("clean", "clean_appointments", appointments.count()), ("clean", "clean_admissions", admissions.count())]
    for name, frame in build_and_store_star(spark, data_dir, refresh_clean=False).items():
        steps.append(("star", name, frame.count()))
    for row in report_bundle_export(spark, data_dir, refresh=False).collect():
        steps.append((f"report:{row['report']}", row["sheet"], row["rows"]))
    steps.append(("provenance", "manifest", artifact_manifest(spark, data_dir).count()))
    return spark.createDataFrame(steps, "step string, output string, rows long")


# -------------------------------------------------------- incremental jobs


# Bumped whenever a stream's state or sink layout changes, so a new layout never
# resumes from an incompatible checkpoint.
STREAM_LAYOUT_VERSION = 2


def _arrivals(data_dir: str, name: str) -> str:
    """A delivered table as the source of a stream: one file, or a folder that part files keep arriving in.

    The bracket makes the path a pattern, which a stream needs to take a single file.
    """
    return f"{data_dir}/{name}.parque[t]"


def _stream_paths(spark, data_dir, name):
    root = f"{dataset_root(spark, data_dir)}/streams/{name}-v{STREAM_LAYOUT_VERSION}"
    return f"{root}/sink", f"{root}/checkpoint"


def streaming_appointment_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the appointment extract through the first-row-per-key cleaner; return the sink."""
    from careflow.streaming.appointments import clean_appointments_continuously

    prepare(spark)
    sink, checkpoint = _stream_paths(spark, data_dir, "appointment_clean")
    out = clean_appointments_continuously(spark, _arrivals(data_dir, "appointments"), sink, checkpoint)
    return out.select(
        "patientid", "appointmentid", "scheduledday", "appointmentday", "waitingdays", "no_show_flag",
        "neighbourhood", "extracted_at",
    )


def streaming_no_show_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    from careflow.streaming.appointments import no_show_counts_continuously

    prepare(spark)
    table, checkpoint = _stream_paths(spark, data_dir, "no_show_by_neighbourhood")
    return no_show_counts_continuously(spark, _arrivals(data_dir, "appointments"), table, checkpoint)


def streaming_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    from careflow.streaming.census import daily_census_continuously

    prepare(spark)
    table, checkpoint = _stream_paths(spark, data_dir, "daily_census")
    return daily_census_continuously(spark, _arrivals(data_dir, "admissions"), table, checkpoint)


def incremental_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from careflow.streaming.feeds import ingest_feeds_continuously

    prepare(spark)
    table, checkpoint = _stream_paths(spark, data_dir, "feed_ingest")
    return ingest_feeds_continuously(spark, _arrivals(data_dir, "feed_lines"), table, checkpoint)


def appointment_merge_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every extract file into the keyed clean-appointments target; return the target."""
    from careflow.plans.merge import merge_extracts

    raw = _raw(spark, data_dir, "appointments")
    target = merge_extracts(spark, raw, f"{dataset_root(spark, data_dir)}/merged/clean_appointments")
    return target.select(
        "patientid", "appointmentid", "source_file", "line_no", "no_show_flag", "sms_received", "waitingdays"
    )
