-- Loaded transactions: accepted feed rows (no rule broken for their file and id, exact repeats
-- collapsed) taken from the earliest file, in ascending name order, that holds their id.
WITH broken AS ({{validate_feed}}),
accepted AS (
  SELECT DISTINCT f.* FROM card_feed f
  WHERE NOT EXISTS (SELECT 1 FROM broken b WHERE b.source_file = f.source_file
                    AND b.trans_id IS NOT DISTINCT FROM f.trans_id)
)
SELECT * FROM accepted a
WHERE a.source_file = (SELECT min(source_file) FROM accepted b WHERE b.trans_id = a.trans_id)
