-- Transactions loaded whatever their date, summarised by calendar month.
WITH broken AS (SELECT * FROM ({{validate_feed}}) WHERE rule <> 'date_in_period'),
accepted AS (
  SELECT DISTINCT f.* FROM card_feed f
  WHERE NOT EXISTS (SELECT 1 FROM broken b WHERE b.source_file = f.source_file
                    AND b.trans_id IS NOT DISTINCT FROM f.trans_id)
), loaded AS (
  SELECT * FROM accepted QUALIFY source_file = min(source_file) OVER (PARTITION BY trans_id)
)
SELECT date_trunc('month', trans_date)::DATE AS period_start, min(source_file) AS opened_by, count(*) AS transactions,
       sum(amt) AS amount, count(DISTINCT card_num) AS cards, count(DISTINCT account_num) AS accounts,
       count(DISTINCT client) AS clients, count(DISTINCT terminal) AS terminals
FROM loaded GROUP BY 1
