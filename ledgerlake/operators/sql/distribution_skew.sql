-- Per key column: rows, distinct values, the most frequent value (ties: smallest) and its share.
WITH u AS (SELECT 'terminal' AS column_name, terminal AS value FROM card_feed
           UNION ALL SELECT 'card_num', card_num FROM card_feed
           UNION ALL SELECT 'account_num', account_num FROM card_feed
           UNION ALL SELECT 'client', client FROM card_feed),
c AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM c WHERE value IS NOT NULL)
SELECT column_name, (SELECT sum(n) FROM c c2 WHERE c2.column_name = r.column_name)::BIGINT AS rows,
       (SELECT count(value) FROM c c2 WHERE c2.column_name = r.column_name) AS distinct_values,
       value AS top_value, n AS top_rows,
       n::DOUBLE / (SELECT sum(n) FROM c c2 WHERE c2.column_name = r.column_name) AS top_share
FROM r WHERE rk = 1
