-- The date of the latest loaded transaction.
WITH loaded AS ({{new_transactions}}) SELECT max(trans_date)::DATE AS report_day FROM loaded
