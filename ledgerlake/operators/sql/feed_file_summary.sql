-- Per feed file: rows, distinct ids, repeats, time range and rows dated off the file's day.
WITH f AS (SELECT *, strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d')::DATE AS file_day FROM card_feed),
d AS (SELECT source_file, count(*) AS dr FROM (SELECT DISTINCT * FROM card_feed) GROUP BY source_file)
SELECT source_file, any_value(file_day) AS file_day, count(*) AS rows, count(DISTINCT trans_id) AS distinct_ids,
       count(*) - any_value(dr) AS repeated_rows, min(trans_date) AS first_trans, max(trans_date) AS last_trans,
       count(*) FILTER (WHERE trans_date::DATE < file_day) AS late_rows,
       count(*) FILTER (WHERE trans_date::DATE > file_day) AS early_rows
FROM f JOIN d USING (source_file) GROUP BY source_file
