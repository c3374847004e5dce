-- The eight most-missing columns of each clean table.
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
shares AS (
SELECT 'appointments' AS source, 'patientid' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE patientid IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'appointmentid' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE appointmentid IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'gender' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE gender IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'scheduledday' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE scheduledday IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'appointmentday' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE appointmentday IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'age' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE age IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'neighbourhood' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE neighbourhood IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'scholarship' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE scholarship IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'hipertension' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE hipertension IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'diabetes' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE diabetes IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'alcoholism' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE alcoholism IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'handcap' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE handcap IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'sms_received' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE sms_received IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'no_show' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE no_show IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'source_file' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE source_file IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'line_no' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE line_no IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'extracted_at' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE extracted_at IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'waitingdays' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE waitingdays IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'no_show_flag' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE no_show_flag IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_appointments
UNION ALL
SELECT 'admissions' AS source, 'sno' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE sno IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'mrd_no' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE mrd_no IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'd_o_a' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE d_o_a IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'd_o_d' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE d_o_d IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'age' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE age IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'gender' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE gender IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'rural' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE rural IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'type_of_admission_emergency_opd' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE type_of_admission_emergency_opd IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'month_year' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE month_year IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'duration_of_stay' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE duration_of_stay IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'duration_of_intensive_unit_stay' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE duration_of_intensive_unit_stay IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'outcome' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE outcome IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'smoking' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE smoking IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'alcohol' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE alcohol IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'dm' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE dm IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'htn' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE htn IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'cad' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE cad IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'prior_cmp' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE prior_cmp IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'ckd' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE ckd IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'hb' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE hb IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'tlc' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE tlc IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'glucose' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE glucose IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'urea' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE urea IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'creatinine' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE creatinine IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'platelets' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE platelets IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'bnp' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE bnp IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'ef' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE ef IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'anaemia' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE anaemia IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'stable_angina' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE stable_angina IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'acs' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE acs IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'stemi' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE stemi IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'heart_failure' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE heart_failure IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'aki' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE aki IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'af' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE af IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'uti' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE uti IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'cardiogenic_shock' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE cardiogenic_shock IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'pulmonary_embolism' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE pulmonary_embolism IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'chest_infection' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE chest_infection IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'source_file' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE source_file IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'extracted_at' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE extracted_at IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'computed_los' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE computed_los IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'final_los' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE final_los IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'outcome_norm' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE outcome_norm IS NULL) * 1000.0 / count(*), 0) / 1000 + 0.0 END AS missing_share FROM clean_admissions
)
SELECT source, column_name, missing_share, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY missing_share DESC, column_name) AS rank FROM shares
) WHERE rank <= 8
