-- Whether each file's latest transaction falls on the first day of a month.
SELECT source_file, max(trans_date) AS latest_trans, day(max(trans_date)) = 1 AS rollover
FROM card_feed GROUP BY source_file
