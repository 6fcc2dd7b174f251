-- Per feed file: the period it opens and the ranges of its expiry dates.
SELECT source_file, min(trans_date) AS first_trans, min(trans_date)::DATE AS period_start,
       (min(trans_date)::DATE + INTERVAL 1 MONTH)::DATE AS period_end,
       min(valid_to) AS min_valid_to, max(valid_to) AS max_valid_to,
       min(passport_valid_to) AS min_passport_valid_to, max(passport_valid_to) AS max_passport_valid_to
FROM card_feed GROUP BY source_file
