WITH dated AS (SELECT *, load_timestamp::DATE AS load_date FROM account_extracts)
SELECT * FROM dated WHERE load_date IS DISTINCT FROM DATE '2024-11-04'
UNION ALL SELECT DISTINCT * FROM dated WHERE load_date = DATE '2024-11-04'
