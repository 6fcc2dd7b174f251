-- Card sessions split by more than thirty minutes of silence.
WITH loaded AS ({{new_transactions}}),
s AS (SELECT *, CASE WHEN lag(trans_date) OVER w IS NULL
                      OR epoch_us(trans_date) - epoch_us(lag(trans_date) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM loaded WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY card_num ORDER BY trans_date, trans_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT card_num, min(trans_date) AS session_start, max(trans_date) AS session_end, count(*) AS transactions,
       count(*) FILTER (WHERE oper_result = 'Отказ') AS declines, sum(amt)::DECIMAL(28,2) AS amount
FROM g GROUP BY card_num, sid
