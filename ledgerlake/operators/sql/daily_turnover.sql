-- Loaded transactions per day, operation type and result.
WITH loaded AS ({{new_transactions}})
SELECT trans_date::DATE AS trans_day, oper_type, oper_result, count(*) AS transactions,
       sum(amt)::DECIMAL(28,2) AS amount, count(DISTINCT card_num) AS cards
FROM loaded GROUP BY ALL
