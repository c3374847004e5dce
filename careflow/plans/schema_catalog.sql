-- Star tables with declared key and grain, tested against their rows.
WITH appointment_values AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(scheduledday, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN timezone('UTC', coalesce(try_strptime(regexp_replace(replace(scheduledday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(replace(scheduledday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S.%f'))) END AS scheduledday,
        CASE WHEN regexp_full_match(appointmentday, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?') THEN timezone('UTC', coalesce(try_strptime(regexp_replace(replace(appointmentday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S'), try_strptime(regexp_replace(replace(appointmentday, 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S.%f'))) END AS appointmentday,
        CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age,
        CASE WHEN regexp_full_match(regexp_replace(scholarship, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(scholarship, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS scholarship,
        CASE WHEN regexp_full_match(regexp_replace(hipertension, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(hipertension, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS hipertension,
        CASE WHEN regexp_full_match(regexp_replace(diabetes, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(diabetes, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS diabetes,
        CASE WHEN regexp_full_match(regexp_replace(alcoholism, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(alcoholism, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS alcoholism,
        CASE WHEN regexp_full_match(regexp_replace(handcap, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(handcap, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS handcap,
        CASE WHEN regexp_full_match(regexp_replace(sms_received, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(sms_received, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sms_received
    )
    FROM appointments
),
appointment_typed AS (
    SELECT *,
        CAST(floor((epoch_us(appointmentday) - epoch_us(scheduledday)) / 86400000000.0) AS BIGINT) AS waitingdays,
        CASE WHEN no_show = 'No' THEN 0.0 WHEN no_show = 'Yes' THEN 1.0 END AS no_show_flag
    FROM appointment_values
),
clean_appointments AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY patientid, appointmentid
                                     ORDER BY extracted_at, source_file, line_no) AS _rn
        FROM appointment_typed
    ) WHERE _rn = 1
),
admission_values AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(d_o_a, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_a, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_a, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_a, '%Y-%m-%d') AS DATE) END AS d_o_a,
        CASE WHEN regexp_full_match(d_o_d, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(d_o_d, '%d/%m/%Y') AS DATE) WHEN regexp_full_match(d_o_d, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(d_o_d, '%Y-%m-%d') AS DATE) END AS d_o_d,
        CASE WHEN regexp_full_match(regexp_replace(age, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS age,
        upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender
    )
    FROM admissions
),
admission_typed AS (
    SELECT *,
        CAST(d_o_d - d_o_a AS DOUBLE) AS computed_los,
        coalesce(CASE WHEN regexp_full_match(regexp_replace(duration_of_stay, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(duration_of_stay, '^\s+|\s+$', '', 'g') AS DOUBLE) END, CAST(d_o_d - d_o_a AS DOUBLE)) AS final_los,
        CASE upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g'))
            WHEN 'EXPIRY' THEN 'DEATH'
            WHEN 'DISCHARGE' THEN 'DISCHARGED'
            WHEN 'DAMA' THEN 'LEFT_AGAINST_ADVICE'
            WHEN 'LAMA' THEN 'LEFT_AGAINST_ADVICE'
            ELSE upper(regexp_replace(outcome, '^\s+|\s+$', '', 'g'))
        END AS outcome_norm
    FROM admission_values
),
clean_admissions AS (
    SELECT DISTINCT * FROM admission_typed
),
observed AS (
    SELECT CAST(timezone('UTC', scheduledday) AS DATE) AS d FROM clean_appointments
    UNION SELECT CAST(timezone('UTC', appointmentday) AS DATE) FROM clean_appointments
    UNION SELECT d_o_a FROM clean_admissions
    UNION SELECT d_o_d FROM clean_admissions
),
observed_days AS (SELECT DISTINCT d FROM observed WHERE d IS NOT NULL),
dim_date AS (SELECT d AS Date, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month, CAST(day(d) AS INTEGER) AS Day, dayname(d) AS Weekday FROM observed_days),
departments AS (
    SELECT neighbourhood AS DepartmentName,
           CAST(row_number() OVER (ORDER BY extracted_at, source_file, line_no, neighbourhood) AS INTEGER) AS DepartmentID,
           'OutpatientLocation' AS Category
    FROM (
        SELECT neighbourhood, extracted_at, source_file, line_no,
               row_number() OVER (PARTITION BY neighbourhood ORDER BY extracted_at, source_file, line_no) AS _rn
        FROM clean_appointments WHERE neighbourhood IS NOT NULL
    ) WHERE _rn = 1
),
fact_appointments AS (
    SELECT appointmentid AS AppointmentID, patientid AS PatientKey,
           CAST(year(CAST(timezone('UTC', appointmentday) AS DATE)) * 10000 + month(CAST(timezone('UTC', appointmentday) AS DATE)) * 100 + day(CAST(timezone('UTC', appointmentday) AS DATE)) AS INTEGER) AS AppointmentDateKey,
           CAST(year(CAST(timezone('UTC', scheduledday) AS DATE)) * 10000 + month(CAST(timezone('UTC', scheduledday) AS DATE)) * 100 + day(CAST(timezone('UTC', scheduledday) AS DATE)) AS INTEGER) AS ScheduledDateKey,
           sms_received AS SMSReceived, no_show AS ShowStatus, waitingdays AS WaitingDays,
           d.DepartmentID AS DepartmentID
    FROM clean_appointments a LEFT JOIN departments d ON a.neighbourhood = d.DepartmentName
),
fact_admissions AS (
    SELECT mrd_no AS PatientKey, CAST(year(d_o_a) * 10000 + month(d_o_a) * 100 + day(d_o_a) AS INTEGER) AS AdmissionDateKey, final_los AS LOS,
           type_of_admission_emergency_opd AS AdmissionType
    FROM clean_admissions
),
fact_discharges AS (SELECT mrd_no AS PatientKey, CAST(year(d_o_d) * 10000 + month(d_o_d) * 100 + day(d_o_d) AS INTEGER) AS DischargeDateKey, outcome_norm AS Outcome FROM clean_admissions),
dim_patient AS (
    SELECT PatientKey, Source, Age, Gender, Neighbourhood FROM (
        SELECT *, row_number() OVER (PARTITION BY PatientKey ORDER BY _p, _at, _f, _pos) AS _rn FROM (
            SELECT patientid AS PatientKey, 'Kaggle' AS Source, age AS Age, gender AS Gender,
                   neighbourhood AS Neighbourhood, 0 AS _p, extracted_at AS _at, source_file AS _f, line_no AS _pos
            FROM clean_appointments
            UNION ALL
            SELECT mrd_no, 'HDHI', age, gender, NULL, 1, extracted_at, NULL, sno FROM clean_admissions
        )
    ) WHERE _rn = 1
),
census_events AS (
    SELECT d_o_a AS day, 1 AS delta FROM clean_admissions WHERE d_o_a IS NOT NULL
    UNION ALL
    SELECT d_o_d AS day, -1 AS delta FROM clean_admissions WHERE d_o_d IS NOT NULL
),
census_days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM census_events
),
census AS (
    SELECT CAST(year(d.day) * 10000 + month(d.day) * 100 + day(d.day) AS INTEGER) AS DateKey,
           CAST(sum(coalesce(n.net, 0)) OVER (ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS OccupiedBeds,
           d.day AS day
    FROM census_days d LEFT JOIN (SELECT day, sum(delta) AS net FROM census_events GROUP BY day) n ON d.day = n.day
)
SELECT 'DimPatient' AS TableName, 'Dimension' AS Type, 'PatientKey' AS PrimaryKey, 'One row per patient key across both sources' AS Grain, 'PatientKey; Source; Age; Gender; Neighbourhood' AS KeyColumns, count(*) AS rows, count(DISTINCT (PatientKey,)) AS distinct_keys FROM dim_patient
UNION ALL
SELECT 'DimDate' AS TableName, 'Dimension' AS Type, 'DateKey' AS PrimaryKey, 'One row per observed calendar day' AS Grain, 'Date; DateKey; Year; Month; Day; Weekday' AS KeyColumns, count(*) AS rows, count(DISTINCT (DateKey,)) AS distinct_keys FROM dim_date
UNION ALL
SELECT 'DimDepartment' AS TableName, 'Dimension' AS Type, 'DepartmentID' AS PrimaryKey, 'One row per outpatient location' AS Grain, 'DepartmentName; DepartmentID; Category' AS KeyColumns, count(*) AS rows, count(DISTINCT (DepartmentID,)) AS distinct_keys FROM departments
UNION ALL
SELECT 'FactAppointments' AS TableName, 'Fact' AS Type, 'AppointmentID' AS PrimaryKey, 'One row per clean appointment' AS Grain, 'AppointmentID; PatientKey; AppointmentDateKey; ScheduledDateKey; SMSReceived; ShowStatus; WaitingDays; DepartmentID' AS KeyColumns, count(*) AS rows, count(DISTINCT (AppointmentID,)) AS distinct_keys FROM fact_appointments
UNION ALL
SELECT 'FactAdmissions' AS TableName, 'Fact' AS Type, '(PatientKey, AdmissionDateKey)' AS PrimaryKey, 'One row per clean admission' AS Grain, 'PatientKey; AdmissionDateKey; LOS; AdmissionType' AS KeyColumns, count(*) AS rows, count(DISTINCT (PatientKey, AdmissionDateKey,)) AS distinct_keys FROM fact_admissions
UNION ALL
SELECT 'FactDischarges' AS TableName, 'Fact' AS Type, '(PatientKey, DischargeDateKey)' AS PrimaryKey, 'One row per clean admission''s discharge' AS Grain, 'PatientKey; DischargeDateKey; Outcome' AS KeyColumns, count(*) AS rows, count(DISTINCT (PatientKey, DischargeDateKey,)) AS distinct_keys FROM fact_discharges
UNION ALL
SELECT 'FactDailyCensus' AS TableName, 'Fact' AS Type, 'DateKey' AS PrimaryKey, 'One row per day from the first to the last admission event' AS Grain, 'DateKey; OccupiedBeds' AS KeyColumns, count(*) AS rows, count(DISTINCT (DateKey,)) AS distinct_keys FROM census
