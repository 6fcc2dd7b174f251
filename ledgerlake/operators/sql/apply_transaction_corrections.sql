-- Each accepted id with the values of its latest file, and how often a later file changed them.
WITH accepted AS ({{accepted_feed_rows}}),
steps AS (
  SELECT *, row(trans_date, card_num, oper_type, amt, oper_result, terminal) AS v,
         lag(row(trans_date, card_num, oper_type, amt, oper_result, terminal)) OVER w AS before,
         row_number() OVER w AS n, first_value(amt) OVER w AS first_amt,
         count(*) OVER (PARTITION BY trans_id) AS files
  FROM accepted WINDOW w AS (PARTITION BY trans_id ORDER BY source_file)
), changes AS (
  SELECT trans_id, count(*) AS corrections, max(source_file) AS corrected_by
  FROM steps WHERE n > 1 AND v IS DISTINCT FROM before GROUP BY trans_id
)
SELECT s.trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, first_amt,
       coalesce(corrections, 0) AS corrections, corrected_by
FROM steps s LEFT JOIN changes c USING (trans_id) WHERE n = files
