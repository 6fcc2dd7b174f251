-- Decline rate per terminal.
WITH loaded AS ({{new_transactions}})
SELECT terminal, count(oper_result) AS attempts, count(*) FILTER (WHERE oper_result = 'Отказ') AS declines,
       CASE WHEN count(oper_result) > 0 THEN (count(*) FILTER (WHERE oper_result = 'Отказ'))::DOUBLE / count(oper_result) END AS decline_rate,
       count(DISTINCT card_num) AS cards
FROM loaded GROUP BY terminal
