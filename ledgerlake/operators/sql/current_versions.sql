-- Open versions of the stored terminal and client histories.
SELECT 'terminal' AS entity, terminal_key AS version_key, terminal_id AS natural_id, start_dt
FROM terminal_versions WHERE end_dt IS NULL
UNION ALL
SELECT 'client', client_key, client_id, start_dt FROM client_versions WHERE end_dt IS NULL
