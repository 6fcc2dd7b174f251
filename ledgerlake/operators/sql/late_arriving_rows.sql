-- Feed rows that came in a file of a later day than the transaction.
WITH f AS (SELECT DISTINCT trans_id, source_file, trans_date,
                  strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS file_day FROM card_feed)
SELECT trans_id, source_file, trans_date, (file_day - trans_date::DATE)::INTEGER AS days_late
FROM f WHERE trans_date::DATE < file_day
