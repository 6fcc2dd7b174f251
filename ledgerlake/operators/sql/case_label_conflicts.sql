-- Transactions with two or more cases and the label they finally carry.
WITH lab AS (SELECT trans_id, outcome FROM (
               SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY closed_at DESC, case_id DESC) AS rk
               FROM case_outcomes WHERE trans_id IS NOT NULL AND outcome IS NOT NULL) WHERE rk = 1)
SELECT c.trans_id, count(*) AS cases, count(*) FILTER (WHERE c.outcome = 'fraud') AS fraud_cases,
       count(*) FILTER (WHERE c.outcome = 'legit') AS legit_cases, count(*) FILTER (WHERE c.outcome IS NULL) AS open_cases,
       any_value(lab.outcome) AS final_outcome
FROM case_outcomes c LEFT JOIN lab USING (trans_id)
WHERE c.trans_id IS NOT NULL GROUP BY c.trans_id HAVING count(*) >= 2
