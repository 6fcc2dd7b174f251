-- Passport numbers and phones held by two or more clients.
WITH loaded AS ({{new_transactions}}),
d AS (SELECT DISTINCT 'passport' AS kind, passport_num AS value, client FROM loaded WHERE passport_num IS NOT NULL
      UNION SELECT DISTINCT 'phone', phone, client FROM loaded WHERE phone IS NOT NULL)
SELECT kind, value, count(*) AS clients, list_sort(list(client)) AS client_ids FROM d GROUP BY kind, value HAVING count(*) >= 2
