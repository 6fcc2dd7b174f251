-- Consecutive transactions of a card in different normalised cities under an hour apart.
WITH loaded AS ({{new_transactions}}),
s AS (SELECT card_num, trans_id, trans_date, lower(trim(terminal_city)) AS city,
             lag(trans_id) OVER w AS first_trans_id, lag(lower(trim(terminal_city))) OVER w AS first_city,
             lag(trans_date) OVER w AS prev_ts
      FROM loaded WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id))
SELECT card_num, first_trans_id, trans_id AS second_trans_id, first_city, city AS second_city,
       floor((epoch_us(trans_date) - epoch_us(prev_ts)) / 1000000)::BIGINT AS gap_seconds
FROM s WHERE first_city <> city AND epoch_us(trans_date) - epoch_us(prev_ts) < 3600000000
