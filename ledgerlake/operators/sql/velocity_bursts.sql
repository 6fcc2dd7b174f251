-- Transactions with five or more uses of the card in the ten minutes up to and including them.
WITH loaded AS ({{new_transactions}}),
c AS (SELECT a.trans_id, a.card_num, a.trans_date, count(*) AS n
      FROM loaded a JOIN loaded b ON a.card_num = b.card_num
       AND b.trans_date <= a.trans_date AND b.trans_date > a.trans_date - INTERVAL 10 MINUTE
      GROUP BY ALL)
SELECT trans_id, card_num, trans_date, n FROM c WHERE n >= 5
