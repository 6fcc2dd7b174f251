-- Per-client activity profile.
WITH loaded AS ({{new_transactions}})
SELECT client, count(DISTINCT card_num) AS cards, count(DISTINCT account_num) AS accounts, count(*) AS transactions,
       count(*) FILTER (WHERE oper_result = 'Отказ') AS declines,
       coalesce(sum(amt) FILTER (WHERE oper_type IN ('Оплата', 'Снятие') AND oper_result = 'Успешно'), 0)::DECIMAL(28,2) AS spent,
       min(trans_date) AS first_trans, max(trans_date) AS last_trans,
       count(DISTINCT lower(trim(terminal_city))) AS cities
FROM loaded GROUP BY client
