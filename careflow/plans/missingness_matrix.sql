-- Average missingness by dataset, before and after cleaning.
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
audit AS (SELECT 'Kaggle' AS Dataset, m.m.Metric AS Metric, m.m.Value AS Value FROM (
    SELECT unnest([
        {'Metric': 'Rows_Raw', 'Value': CAST(count(*) AS DOUBLE)},
        {'Metric': 'Duplicates_Raw', 'Value': CAST(count(*) - count(DISTINCT (patientid, appointmentid)) AS DOUBLE)},
        {'Metric': 'AvgMissing_BeforePct', 'Value': CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE patientid IS NULL OR patientid IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE appointmentid IS NULL) + count(*) FILTER (WHERE gender IS NULL OR gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE scheduledday IS NULL OR scheduledday IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE appointmentday IS NULL OR appointmentday IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE neighbourhood IS NULL OR neighbourhood IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE scholarship IS NULL OR scholarship IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE hipertension IS NULL OR hipertension IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE diabetes IS NULL OR diabetes IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE alcoholism IS NULL OR alcoholism IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE handcap IS NULL OR handcap IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE sms_received IS NULL OR sms_received IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE no_show IS NULL OR no_show IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE source_file IS NULL OR source_file IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE line_no IS NULL) + count(*) FILTER (WHERE extracted_at IS NULL)) * 100.0 / (count(*) * 17) END}
    ]) AS m FROM appointments
    UNION ALL
    SELECT unnest([
        {'Metric': 'Rows_Clean', 'Value': CAST(count(*) AS DOUBLE)},
        {'Metric': 'Duplicates_Clean', 'Value': CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_appointments)) AS DOUBLE)},
        {'Metric': 'AvgMissing_AfterPct', 'Value': CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE patientid IS NULL) + count(*) FILTER (WHERE appointmentid IS NULL) + count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE scheduledday IS NULL) + count(*) FILTER (WHERE appointmentday IS NULL) + count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE neighbourhood IS NULL) + count(*) FILTER (WHERE scholarship IS NULL) + count(*) FILTER (WHERE hipertension IS NULL) + count(*) FILTER (WHERE diabetes IS NULL) + count(*) FILTER (WHERE alcoholism IS NULL) + count(*) FILTER (WHERE handcap IS NULL) + count(*) FILTER (WHERE sms_received IS NULL) + count(*) FILTER (WHERE no_show IS NULL) + count(*) FILTER (WHERE source_file IS NULL) + count(*) FILTER (WHERE line_no IS NULL) + count(*) FILTER (WHERE extracted_at IS NULL) + count(*) FILTER (WHERE waitingdays IS NULL) + count(*) FILTER (WHERE no_show_flag IS NULL)) * 100.0 / (count(*) * 19) END}
    ]) AS m FROM clean_appointments
) AS m
UNION ALL
SELECT 'HDHI' AS Dataset, m.m.Metric AS Metric, m.m.Value AS Value FROM (
    SELECT unnest([
        {'Metric': 'Rows_Raw', 'Value': CAST(count(*) AS DOUBLE)},
        {'Metric': 'Duplicates_Raw', 'Value': CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS DOUBLE)},
        {'Metric': 'AvgMissing_BeforePct', 'Value': CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE sno IS NULL) + count(*) FILTER (WHERE mrd_no IS NULL OR mrd_no IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE d_o_a IS NULL OR d_o_a IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE d_o_d IS NULL OR d_o_d IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE age IS NULL OR age IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE gender IS NULL OR gender IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE rural IS NULL OR rural IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE type_of_admission_emergency_opd IS NULL OR type_of_admission_emergency_opd IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE month_year IS NULL OR month_year IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE duration_of_stay IS NULL OR duration_of_stay IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE duration_of_intensive_unit_stay IS NULL OR duration_of_intensive_unit_stay IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE outcome IS NULL OR outcome IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE smoking IS NULL) + count(*) FILTER (WHERE alcohol IS NULL) + count(*) FILTER (WHERE dm IS NULL) + count(*) FILTER (WHERE htn IS NULL) + count(*) FILTER (WHERE cad IS NULL) + count(*) FILTER (WHERE prior_cmp IS NULL) + count(*) FILTER (WHERE ckd IS NULL) + count(*) FILTER (WHERE hb IS NULL OR hb IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE tlc IS NULL OR tlc IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE glucose IS NULL OR glucose IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE urea IS NULL OR urea IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE creatinine IS NULL OR creatinine IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE platelets IS NULL OR platelets IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE bnp IS NULL OR bnp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE ef IS NULL OR ef IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE anaemia IS NULL) + count(*) FILTER (WHERE stable_angina IS NULL) + count(*) FILTER (WHERE acs IS NULL) + count(*) FILTER (WHERE stemi IS NULL) + count(*) FILTER (WHERE heart_failure IS NULL) + count(*) FILTER (WHERE aki IS NULL) + count(*) FILTER (WHERE af IS NULL) + count(*) FILTER (WHERE uti IS NULL) + count(*) FILTER (WHERE cardiogenic_shock IS NULL) + count(*) FILTER (WHERE pulmonary_embolism IS NULL) + count(*) FILTER (WHERE chest_infection IS NULL) + count(*) FILTER (WHERE source_file IS NULL OR source_file IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) + count(*) FILTER (WHERE extracted_at IS NULL)) * 100.0 / (count(*) * 40) END}
    ]) AS m FROM admissions
    UNION ALL
    SELECT unnest([
        {'Metric': 'Rows_Clean', 'Value': CAST(count(*) AS DOUBLE)},
        {'Metric': 'Duplicates_Clean', 'Value': CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean_admissions)) AS DOUBLE)},
        {'Metric': 'AvgMissing_AfterPct', 'Value': CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) FILTER (WHERE sno IS NULL) + count(*) FILTER (WHERE mrd_no IS NULL) + count(*) FILTER (WHERE d_o_a IS NULL) + count(*) FILTER (WHERE d_o_d IS NULL) + count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE gender IS NULL) + count(*) FILTER (WHERE rural IS NULL) + count(*) FILTER (WHERE type_of_admission_emergency_opd IS NULL) + count(*) FILTER (WHERE month_year IS NULL) + count(*) FILTER (WHERE duration_of_stay IS NULL) + count(*) FILTER (WHERE duration_of_intensive_unit_stay IS NULL) + count(*) FILTER (WHERE outcome IS NULL) + count(*) FILTER (WHERE smoking IS NULL) + count(*) FILTER (WHERE alcohol IS NULL) + count(*) FILTER (WHERE dm IS NULL) + count(*) FILTER (WHERE htn IS NULL) + count(*) FILTER (WHERE cad IS NULL) + count(*) FILTER (WHERE prior_cmp IS NULL) + count(*) FILTER (WHERE ckd IS NULL) + count(*) FILTER (WHERE hb IS NULL) + count(*) FILTER (WHERE tlc IS NULL) + count(*) FILTER (WHERE glucose IS NULL) + count(*) FILTER (WHERE urea IS NULL) + count(*) FILTER (WHERE creatinine IS NULL) + count(*) FILTER (WHERE platelets IS NULL) + count(*) FILTER (WHERE bnp IS NULL) + count(*) FILTER (WHERE ef IS NULL) + count(*) FILTER (WHERE anaemia IS NULL) + count(*) FILTER (WHERE stable_angina IS NULL) + count(*) FILTER (WHERE acs IS NULL) + count(*) FILTER (WHERE stemi IS NULL) + count(*) FILTER (WHERE heart_failure IS NULL) + count(*) FILTER (WHERE aki IS NULL) + count(*) FILTER (WHERE af IS NULL) + count(*) FILTER (WHERE uti IS NULL) + count(*) FILTER (WHERE cardiogenic_shock IS NULL) + count(*) FILTER (WHERE pulmonary_embolism IS NULL) + count(*) FILTER (WHERE chest_infection IS NULL) + count(*) FILTER (WHERE source_file IS NULL) + count(*) FILTER (WHERE extracted_at IS NULL) + count(*) FILTER (WHERE computed_los IS NULL) + count(*) FILTER (WHERE final_los IS NULL) + count(*) FILTER (WHERE outcome_norm IS NULL)) * 100.0 / (count(*) * 43) END}
    ]) AS m FROM clean_admissions
) AS m)
SELECT Dataset AS dataset,
    max(Value) FILTER (WHERE Metric = 'AvgMissing_BeforePct') AS before_pct,
    max(Value) FILTER (WHERE Metric = 'AvgMissing_AfterPct') AS after_pct
FROM audit GROUP BY Dataset
