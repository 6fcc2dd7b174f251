-- Each distinct (trans_id, trans_date, client) of the feed with the stored client version valid then.
WITH t AS (SELECT DISTINCT trans_id, trans_date, client FROM card_feed),
m AS (SELECT t.*, v.client_key, v.start_dt, v.passport_valid_to, v.phone,
             row_number() OVER (PARTITION BY t.trans_id, t.trans_date, t.client
                                ORDER BY v.start_dt DESC, v.client_key DESC) AS rk
      FROM t JOIN client_versions v ON v.client_id = t.client AND v.start_dt <= t.trans_date
        AND (v.end_dt IS NULL OR t.trans_date < v.end_dt))
SELECT t.trans_id, t.trans_date, t.client, m.client_key, m.start_dt AS version_start,
       m.passport_valid_to, m.phone AS version_phone
FROM t LEFT JOIN (SELECT * FROM m WHERE rk = 1) m
  ON m.trans_id = t.trans_id AND m.trans_date = t.trans_date AND m.client = t.client
