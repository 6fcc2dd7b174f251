-- What each daily fact partition holds.
WITH loaded AS ({{new_transactions}})
SELECT trans_date::DATE AS trans_day, count(*) AS rows, sum(amt)::DECIMAL(28,2) AS amount, count(DISTINCT source_file) AS files
FROM loaded GROUP BY ALL
