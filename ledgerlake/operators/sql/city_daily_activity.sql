-- Activity per normalised city and day.
WITH loaded AS ({{new_transactions}})
SELECT lower(trim(terminal_city)) AS city, trans_date::DATE AS trans_day, count(*) AS transactions,
       count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (WHERE oper_result = 'Успешно'), 0)::DECIMAL(28,2) AS amount
FROM loaded GROUP BY ALL
