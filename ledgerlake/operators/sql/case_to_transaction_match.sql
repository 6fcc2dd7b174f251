-- Each case checked against the loaded transaction it names.
WITH loaded AS ({{new_transactions}})
SELECT c.case_id,
       CASE WHEN c.trans_id IS NULL THEN 'no_trans_id' WHEN l.trans_id IS NULL THEN 'unknown_trans_id'
            WHEN l.card_num IS DISTINCT FROM c.card_num THEN 'card_mismatch' ELSE 'matched' END AS status,
       l.trans_date
FROM case_outcomes c LEFT JOIN loaded l ON l.trans_id = c.trans_id
