-- The transaction fact with natural card and terminal ids.
WITH loaded AS ({{new_transactions}})
SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal FROM loaded
