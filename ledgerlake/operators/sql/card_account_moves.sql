-- Transactions whose account differs from the card's previous transaction's.
WITH loaded AS ({{new_transactions}}),
s AS (SELECT card_num, trans_date, trans_id, account_num,
             lag(account_num) OVER (PARTITION BY card_num ORDER BY trans_date, trans_id) AS prev
      FROM loaded)
SELECT card_num, trans_date AS changed_at, trans_id, prev AS from_account, account_num AS to_account
FROM s WHERE prev IS NOT NULL AND prev <> account_num
