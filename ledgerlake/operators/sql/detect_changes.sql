-- Distinct terminal tuples of the feed that no stored terminal version has held.
SELECT terminal AS terminal_id, terminal_type, terminal_city, terminal_address FROM card_feed
EXCEPT
SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM terminal_versions
