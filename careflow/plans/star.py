"""Star schema over the clean tables: three dimensions, four facts, KPIs and checks.

Tables and declared keys:

- DimPatient (PatientKey), DimDate (DateKey), DimDepartment (DepartmentID)
- FactAppointments (AppointmentID), FactAdmissions (PatientKey, AdmissionDateKey),
  FactDischarges (PatientKey, DischargeDateKey), FactDailyCensus (DateKey)

Joins to a dimension are plain joins: adaptive execution broadcasts a side only
when its measured size is under the broadcast threshold and splits skewed
partitions otherwise, so a large patient dimension is never forced into memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.dates import calendar_columns, date_key, key_to_date, period_start, utc_day
from careflow.operators.dedup import first_by_key
from careflow.operators.occupancy import running_census

STAR_TABLES = (
    "DimPatient",
    "DimDate",
    "DimDepartment",
    "FactAppointments",
    "FactAdmissions",
    "FactDischarges",
    "FactDailyCensus",
)

# Declared key, type and grain of each star table.
CATALOG = {
    "DimPatient": ("Dimension", ("PatientKey",), "One row per patient key across both sources"),
    "DimDate": ("Dimension", ("DateKey",), "One row per observed calendar day"),
    "DimDepartment": ("Dimension", ("DepartmentID",), "One row per outpatient location"),
    "FactAppointments": ("Fact", ("AppointmentID",), "One row per clean appointment"),
    "FactAdmissions": ("Fact", ("PatientKey", "AdmissionDateKey"), "One row per clean admission"),
    "FactDischarges": ("Fact", ("PatientKey", "DischargeDateKey"), "One row per clean admission's discharge"),
    "FactDailyCensus": ("Fact", ("DateKey",), "One row per day from the first to the last admission event"),
}


def dim_patient(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    """One row per patient key (exact text, null is one key), appointments first.

    Attributes come from the winning source's first row: appointments ordered by
    delivery (extracted_at, source_file, line_no), admissions by (extracted_at, sno).
    """
    appt = appointments.select(
        F.col("patientid").cast("string").alias("PatientKey"),
        F.lit("Kaggle").alias("Source"),
        F.col("age").cast("double").alias("Age"),
        F.col("gender").cast("string").alias("Gender"),
        F.col("neighbourhood").cast("string").alias("Neighbourhood"),
        F.lit(0).alias("_priority"),
        F.col("extracted_at").alias("_at"),
        F.col("source_file").alias("_file"),
        F.col("line_no").cast("long").alias("_pos"),
    )
    adm = admissions.select(
        F.col("mrd_no").cast("string").alias("PatientKey"),
        F.lit("HDHI").alias("Source"),
        F.col("age").cast("double").alias("Age"),
        F.col("gender").cast("string").alias("Gender"),
        F.lit(None).cast("string").alias("Neighbourhood"),
        F.lit(1).alias("_priority"),
        F.col("extracted_at").alias("_at"),
        F.lit(None).cast("string").alias("_file"),
        F.col("sno").cast("long").alias("_pos"),
    )
    both = appt.unionByName(adm)
    first = first_by_key(both, ["PatientKey"], ["_priority", "_at", "_file", "_pos"])
    return first.select("PatientKey", "Source", "Age", "Gender", "Neighbourhood")


def observed_days(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    """Distinct UTC days seen in the four appointment and admission date columns."""
    days = (
        appointments.select(F.inline(F.array(F.struct(utc_day(F.col("scheduledday")).alias("Date")),
                                             F.struct(utc_day(F.col("appointmentday")).alias("Date")))))
        .unionByName(admissions.select(F.inline(F.array(F.struct(F.col("d_o_a").alias("Date")),
                                                        F.struct(F.col("d_o_d").alias("Date"))))))
    )
    return days.where(F.col("Date").isNotNull()).distinct()


def dim_date(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    """Date dimension of observed days only (not a dense calendar)."""
    return observed_days(appointments, admissions).select(*calendar_columns(F.col("Date")))


def dim_date_dense(appointments: DataFrame, admissions: DataFrame) -> DataFrame:
    """Gap-free date dimension from the first to the last observed day."""
    days = observed_days(appointments, admissions)
    bounds = days.agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    return spine.select(*calendar_columns(F.col("Date")))


def dim_department(appointments: DataFrame) -> DataFrame:
    """Outpatient locations (exact text) numbered from 1 in first-seen delivery order.

    The numbering window runs over one row per location.
    """
    if "neighbourhood" not in appointments.columns:
        spark = appointments.sparkSession
        return spark.createDataFrame([], "DepartmentName string, DepartmentID int, Category string")
    firsts = (
        appointments.where(F.col("neighbourhood").isNotNull())
        .groupBy(F.col("neighbourhood").alias("DepartmentName"))
        .agg(F.min(F.struct("extracted_at", "source_file", "line_no")).alias("_first"))
    )
    numbered = firsts.withColumn(
        "DepartmentID", F.row_number().over(Window.orderBy("_first", "DepartmentName")).cast("int")
    )
    return numbered.select("DepartmentName", "DepartmentID", F.lit("OutpatientLocation").alias("Category"))


def fact_appointments(appointments: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per clean appointment with patient and date keys and its department."""
    dept = departments.select(F.col("DepartmentName"), F.col("DepartmentID"))
    joined = appointments.join(dept, appointments["neighbourhood"] == dept["DepartmentName"], "left")
    return joined.select(
        F.col("appointmentid").cast("long").alias("AppointmentID"),
        F.col("patientid").cast("string").alias("PatientKey"),
        date_key(utc_day(F.col("appointmentday"))).alias("AppointmentDateKey"),
        date_key(utc_day(F.col("scheduledday"))).alias("ScheduledDateKey"),
        F.col("sms_received").cast("double").alias("SMSReceived"),
        F.col("no_show").cast("string").alias("ShowStatus"),
        F.col("waitingdays").cast("long").alias("WaitingDays"),
        F.col("DepartmentID").cast("int").alias("DepartmentID"),
    )


def fact_admissions(admissions: DataFrame) -> DataFrame:
    """Patient, admission date key, LOS and type per clean admission (nulls kept)."""
    return admissions.select(
        F.col("mrd_no").cast("string").alias("PatientKey"),
        date_key(F.col("d_o_a")).alias("AdmissionDateKey"),
        F.col("final_los").cast("double").alias("LOS"),
        F.col("type_of_admission_emergency_opd").cast("string").alias("AdmissionType"),
    )


def fact_discharges(admissions: DataFrame) -> DataFrame:
    """Patient, discharge date key and normalised outcome per clean admission."""
    outcome = "outcome_norm" if "outcome_norm" in admissions.columns else "outcome"
    return admissions.select(
        F.col("mrd_no").cast("string").alias("PatientKey"),
        date_key(F.col("d_o_d")).alias("DischargeDateKey"),
        F.col(outcome).cast("string").alias("Outcome"),
    )


def fact_daily_census(admissions: DataFrame) -> DataFrame:
    """Beds per day: the admission day counts, the discharge day does not; no clipping."""
    census = running_census(admissions, "d_o_a", "d_o_d", end_inclusive=False, clip_at_zero=False)
    return census.select(date_key(F.col("date")).alias("DateKey"), F.col("occupied_beds").alias("OccupiedBeds"))


def build_star(appointments: DataFrame, admissions: DataFrame) -> dict[str, DataFrame]:
    """All seven star tables as lazy plans over the two clean tables."""
    departments = dim_department(appointments)
    return {
        "DimPatient": dim_patient(appointments, admissions),
        "DimDate": dim_date(appointments, admissions),
        "DimDepartment": departments,
        "FactAppointments": fact_appointments(appointments, departments),
        "FactAdmissions": fact_admissions(admissions),
        "FactDischarges": fact_discharges(admissions),
        "FactDailyCensus": fact_daily_census(admissions),
    }


# ------------------------------------------------------------------- queries


def monthly_occupancy(census: DataFrame) -> DataFrame:
    """Mean OccupiedBeds per ``yyyyMM`` month of the census."""
    return census.groupBy(F.substring(F.col("DateKey").cast("string"), 1, 6).alias("YearMonth")).agg(
        F.avg("OccupiedBeds").alias("avg_beds")
    )


def avg_los_by_type(frame: DataFrame, type_col: str, los_col: str) -> DataFrame:
    """Mean LOS per non-null admission type (negatives count; null LOS ignored)."""
    return (
        frame.where(F.col(type_col).isNotNull())
        .groupBy(F.col(type_col).alias("AdmissionType"))
        .agg(F.avg(los_col).alias("avg_los"))
    )


def raw_star_agreement(clean_admissions: DataFrame, star_census: DataFrame, star_admissions: DataFrame) -> DataFrame:
    """The two benchmark questions answered from clean tables and from the star."""
    raw_month = monthly_occupancy(fact_daily_census(clean_admissions))
    star_month = monthly_occupancy(star_census)
    raw_los = avg_los_by_type(clean_admissions, "type_of_admission_emergency_opd", "final_los")
    star_los = avg_los_by_type(star_admissions, "AdmissionType", "LOS")

    def side(df, key, val, question, name):
        return df.select(F.lit(question).alias("question"), F.col(key).alias("group_value"), F.col(val).alias(name))

    raw = side(raw_month, "YearMonth", "avg_beds", "monthly_occupancy", "raw_value").unionByName(
        side(raw_los, "AdmissionType", "avg_los", "avg_los_by_type", "raw_value")
    )
    star = side(star_month, "YearMonth", "avg_beds", "monthly_occupancy", "star_value").unionByName(
        side(star_los, "AdmissionType", "avg_los", "avg_los_by_type", "star_value")
    )
    joined = raw.join(star, on=["question", "group_value"], how="full_outer")
    r, s = F.col("raw_value"), F.col("star_value")
    agree = (
        r.isNotNull()
        & s.isNotNull()
        & (F.abs(r - s) <= F.lit(1e-9) * F.greatest(F.abs(r), F.abs(s), F.lit(1e-300)))
    )
    return joined.select("question", "group_value", "raw_value", "star_value", F.coalesce(agree, F.lit(False)).alias("agree"))


def kpi_bed_occupancy(census: DataFrame, dense_dates: DataFrame, period: str = "month") -> DataFrame:
    """Mean occupied beds per period over census days (a bed count; no capacity is known)."""
    joined = census.join(dense_dates.select("DateKey", "Date"), on="DateKey", how="inner")
    return joined.groupBy(period_start(F.col("Date"), period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("census_days"), F.avg("OccupiedBeds").alias("avg_occupied_beds")
    )


def kpi_admission_volume(admissions_fact: DataFrame, period: str = "month") -> DataFrame:
    """Admissions per period and admission type (null type is a group)."""
    keyed = admissions_fact.where(F.col("AdmissionDateKey").isNotNull())
    return keyed.groupBy(
        period_start(key_to_date(F.col("AdmissionDateKey")), period).alias("period_start"), "AdmissionType"
    ).agg(F.count(F.lit(1)).alias("admissions"))


def kpi_average_los(
    admissions_fact: DataFrame, patients: DataFrame | None = None, period: str = "month", by_gender: bool = False
) -> DataFrame:
    """Admissions and mean LOS per period, admission type and optionally patient gender.

    With ``by_gender`` the admissions are first summed per patient, period and
    type (count, LOS sum, LOS count), so the join to the patient dimension sees
    one row per such group and a frequently admitted patient is one row.
    """
    keyed = admissions_fact.where(F.col("AdmissionDateKey").isNotNull()).withColumn(
        "period_start", period_start(key_to_date(F.col("AdmissionDateKey")), period)
    )
    if not by_gender:
        return keyed.groupBy("period_start", "AdmissionType", F.lit(None).cast("string").alias("Gender")).agg(
            F.count(F.lit(1)).alias("admissions"), F.avg("LOS").alias("avg_los")
        )
    if patients is None:
        raise ValueError("by_gender needs the patient dimension")
    per_patient = keyed.groupBy("PatientKey", "period_start", "AdmissionType").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("LOS").alias("_sum"), F.count("LOS").alias("_cnt")
    )
    pat = patients.select(F.col("PatientKey").alias("_pk"), "Gender")
    joined = per_patient.join(pat, per_patient["PatientKey"].eqNullSafe(pat["_pk"]), "left")
    return joined.groupBy("period_start", "AdmissionType", "Gender").agg(
        F.sum("_n").alias("admissions"), (F.sum("_sum") / F.sum("_cnt")).alias("avg_los")
    )


def kpi_discharge_volume(discharges_fact: DataFrame, period: str = "month", by_outcome: bool = False) -> DataFrame:
    """Discharges per period, optionally by outcome (a count, not a rate)."""
    keyed = discharges_fact.where(F.col("DischargeDateKey").isNotNull())
    outcome = F.col("Outcome") if by_outcome else F.lit(None).cast("string")
    return keyed.groupBy(
        period_start(key_to_date(F.col("DischargeDateKey")), period).alias("period_start"), outcome.alias("Outcome")
    ).agg(F.count(F.lit(1)).alias("discharges"))


def kpi_no_show_rate(appointments_fact: DataFrame, departments: DataFrame, period: str = "month") -> DataFrame:
    """Share of appointments missed per period and department (exactly 'Yes' is missed).

    Counted per department id first, then the (one row per department) names
    are attached, so the join never sees appointment rows.
    """
    keyed = appointments_fact.where(F.col("AppointmentDateKey").isNotNull())
    counts = keyed.groupBy(
        period_start(key_to_date(F.col("AppointmentDateKey")), period).alias("period_start"), "DepartmentID"
    ).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("ShowStatus") == "Yes").alias("no_shows"),
    )
    names = departments.select(F.col("DepartmentID").alias("_id"), "DepartmentName")
    joined = counts.join(names, counts["DepartmentID"] == names["_id"], "left")
    return joined.select(
        "period_start",
        "DepartmentID",
        "DepartmentName",
        "appointments",
        "no_shows",
        (F.col("no_shows") / F.col("appointments")).alias("no_show_rate"),
    )


def patient_activity(patients: DataFrame, appointments_fact: DataFrame, admissions_fact: DataFrame) -> DataFrame:
    """Per patient: appointments, missed ones, admissions and valid inpatient days.

    Each fact is aggregated to one row per patient before joining, so a patient
    with very many visits is one row by the time it reaches the join.
    """
    appt = appointments_fact.groupBy(F.col("PatientKey").alias("_ak")).agg(
        F.count(F.lit(1)).alias("appointments"), F.count_if(F.col("ShowStatus") == "Yes").alias("missed")
    )
    adm = admissions_fact.groupBy(F.col("PatientKey").alias("_dk")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum(F.when(F.col("LOS") >= 0, F.col("LOS"))).alias("los_days"),
    )
    joined = patients.join(appt, patients["PatientKey"].eqNullSafe(appt["_ak"]), "left").join(
        adm, patients["PatientKey"].eqNullSafe(adm["_dk"]), "left"
    )
    return joined.select(
        "PatientKey",
        "Source",
        F.coalesce("appointments", F.lit(0)).cast("long").alias("appointments"),
        F.coalesce("missed", F.lit(0)).cast("long").alias("missed"),
        F.coalesce("admissions", F.lit(0)).cast("long").alias("admissions"),
        F.coalesce("los_days", F.lit(0.0)).cast("double").alias("los_days"),
    )


def schema_catalog(star: dict[str, DataFrame]) -> DataFrame:
    """Each star table's type, declared key and grain, with rows and distinct declared keys."""
    parts = []
    for name in STAR_TABLES:
        frame = star[name]
        kind, key, grain = CATALOG[name]
        declared = key[0] if len(key) == 1 else "(" + ", ".join(key) + ")"
        parts.append(
            frame.agg(
                F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*[F.col(k) for k in key])).alias("distinct_keys")
            ).select(
                F.lit(name).alias("TableName"),
                F.lit(kind).alias("Type"),
                F.lit(declared).alias("PrimaryKey"),
                F.lit(grain).alias("Grain"),
                F.lit("; ".join(frame.columns)).alias("KeyColumns"),
                F.col("rows").cast("long"),
                F.col("distinct_keys").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Fact key columns and the dimension (and its key) each must match.
FOREIGN_KEYS = (
    ("FactAppointments", "PatientKey", "DimPatient", "PatientKey"),
    ("FactAppointments", "AppointmentDateKey", "DimDate", "DateKey"),
    ("FactAppointments", "ScheduledDateKey", "DimDate", "DateKey"),
    ("FactAppointments", "DepartmentID", "DimDepartment", "DepartmentID"),
    ("FactAdmissions", "PatientKey", "DimPatient", "PatientKey"),
    ("FactAdmissions", "AdmissionDateKey", "DimDate", "DateKey"),
    ("FactDischarges", "PatientKey", "DimPatient", "PatientKey"),
    ("FactDischarges", "DischargeDateKey", "DimDate", "DateKey"),
    ("FactDailyCensus", "DateKey", "DimDate", "DateKey"),
)


def orphan_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Per fact key column: rows with a non-null key, and those with no dimension row.

    Fact keys are counted per distinct value first; the join then sees one row
    per key value on each side.
    """
    parts = []
    for fact, col, dim, dim_key in FOREIGN_KEYS:
        counts = star[fact].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        keys = star[dim].select(F.col(dim_key).alias("_d")).where(F.col("_d").isNotNull()).distinct()
        joined = counts.join(keys, counts["_k"] == keys["_d"], "left")
        parts.append(
            joined.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("keyed_rows"),
                F.coalesce(F.sum(F.when(F.col("_d").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            ).select(
                F.lit(fact).alias("fact_table"),
                F.lit(col).alias("key_column"),
                F.lit(dim).alias("dimension"),
                "keyed_rows",
                "orphan_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
