-- Catalogued fields present in their clean table, with non-null counts.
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
measured AS (
SELECT 'appointments' AS source, 'patientid' AS field, count(patientid) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'appointmentid' AS field, count(appointmentid) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'gender' AS field, count(gender) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'scheduledday' AS field, count(scheduledday) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'appointmentday' AS field, count(appointmentday) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'age' AS field, count(age) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'neighbourhood' AS field, count(neighbourhood) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'scholarship' AS field, count(scholarship) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'hipertension' AS field, count(hipertension) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'diabetes' AS field, count(diabetes) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'alcoholism' AS field, count(alcoholism) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'handcap' AS field, count(handcap) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'sms_received' AS field, count(sms_received) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'no_show' AS field, count(no_show) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'source_file' AS field, count(source_file) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'line_no' AS field, count(line_no) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'extracted_at' AS field, count(extracted_at) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'waitingdays' AS field, count(waitingdays) AS non_null FROM clean_appointments
UNION ALL
SELECT 'appointments' AS source, 'no_show_flag' AS field, count(no_show_flag) AS non_null FROM clean_appointments
UNION ALL
SELECT 'admissions' AS source, 'sno' AS field, count(sno) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'mrd_no' AS field, count(mrd_no) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'd_o_a' AS field, count(d_o_a) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'd_o_d' AS field, count(d_o_d) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'age' AS field, count(age) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'gender' AS field, count(gender) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'rural' AS field, count(rural) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'type_of_admission_emergency_opd' AS field, count(type_of_admission_emergency_opd) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'month_year' AS field, count(month_year) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'duration_of_stay' AS field, count(duration_of_stay) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'duration_of_intensive_unit_stay' AS field, count(duration_of_intensive_unit_stay) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'outcome' AS field, count(outcome) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'smoking' AS field, count(smoking) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'alcohol' AS field, count(alcohol) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'dm' AS field, count(dm) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'htn' AS field, count(htn) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'cad' AS field, count(cad) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'prior_cmp' AS field, count(prior_cmp) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'ckd' AS field, count(ckd) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'hb' AS field, count(hb) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'tlc' AS field, count(tlc) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'glucose' AS field, count(glucose) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'urea' AS field, count(urea) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'creatinine' AS field, count(creatinine) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'platelets' AS field, count(platelets) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'bnp' AS field, count(bnp) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'ef' AS field, count(ef) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'anaemia' AS field, count(anaemia) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'stable_angina' AS field, count(stable_angina) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'acs' AS field, count(acs) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'stemi' AS field, count(stemi) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'heart_failure' AS field, count(heart_failure) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'aki' AS field, count(aki) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'af' AS field, count(af) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'uti' AS field, count(uti) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'cardiogenic_shock' AS field, count(cardiogenic_shock) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'pulmonary_embolism' AS field, count(pulmonary_embolism) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'chest_infection' AS field, count(chest_infection) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'source_file' AS field, count(source_file) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'extracted_at' AS field, count(extracted_at) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'computed_los' AS field, count(computed_los) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'final_los' AS field, count(final_los) AS non_null FROM clean_admissions
UNION ALL
SELECT 'admissions' AS source, 'outcome_norm' AS field, count(outcome_norm) AS non_null FROM clean_admissions
)
SELECT c.source, c.field, c.semantics, c.target_model, m.non_null
FROM field_catalog c JOIN measured m ON c.source = m.source AND c.field = m.field
