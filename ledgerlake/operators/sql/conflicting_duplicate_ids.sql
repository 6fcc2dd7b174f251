-- Ids that arrive with different contents, within a file or across files.
WITH c AS (SELECT DISTINCT trans_id, trans_date, card_num, account_num, valid_to, client, last_name, first_name,
                  patronymic, date_of_birth, passport_num, passport_valid_to, phone, oper_type, amt, oper_result,
                  terminal, terminal_type, terminal_city, terminal_address FROM card_feed),
n AS (SELECT trans_id, count(*) AS contents FROM c GROUP BY trans_id HAVING count(*) >= 2),
fc AS (SELECT trans_id, source_file, count(*) AS k FROM (
         SELECT DISTINCT source_file, trans_id, trans_date, card_num, account_num, valid_to, client, last_name,
                first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, oper_type, amt,
                oper_result, terminal, terminal_type, terminal_city, terminal_address FROM card_feed)
       GROUP BY trans_id, source_file)
SELECT n.trans_id, any_value(contents) AS contents, count(*) AS files, max(k) > 1 AS same_file
FROM n JOIN fc USING (trans_id) GROUP BY n.trans_id
