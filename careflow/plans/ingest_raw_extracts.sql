-- Row and column counts of the delivered extracts.
SELECT 'appointments' AS source, count(*) AS rows_raw, CAST(17 AS INTEGER) AS columns_raw FROM appointments
UNION ALL SELECT 'admissions', count(*), CAST(40 AS INTEGER) FROM admissions
