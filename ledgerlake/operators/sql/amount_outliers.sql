-- Transactions above the card mean plus three population standard deviations (cards with 10+ amounts).
WITH loaded AS ({{new_transactions}}),
rows AS (SELECT * FROM loaded WHERE amt IS NOT NULL),
stats AS (SELECT card_num, count(*) AS n, avg(amt::DOUBLE) AS card_mean, stddev_pop(amt::DOUBLE) AS card_std
          FROM rows GROUP BY card_num HAVING count(*) >= 10)
SELECT trans_id, card_num, amt, card_mean, card_std FROM rows JOIN stats USING (card_num)
WHERE amt::DOUBLE > card_mean + 3 * card_std
