-- Feed rows that break no rule for their file and id, exact repeats kept once.
WITH broken AS ({{validate_feed}})
SELECT DISTINCT f.* FROM card_feed f
WHERE NOT EXISTS (SELECT 1 FROM broken b WHERE b.source_file = f.source_file
                  AND b.trans_id IS NOT DISTINCT FROM f.trans_id)
