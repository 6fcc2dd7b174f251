-- Every rule each feed row breaks, per (file, id, rule), with the number of rows concerned.
WITH period AS (
  SELECT date_trunc('month', strptime(regexp_extract(min(source_file), '(\d{8})', 1), '%Y%m%d'))::DATE AS p_start
  FROM card_feed
), rows AS (
  SELECT f.*, p.p_start, (p.p_start + INTERVAL 1 MONTH)::DATE AS p_end FROM card_feed f, period p
), conflicts AS (
  SELECT source_file, trans_id
  FROM (SELECT DISTINCT source_file, trans_id, trans_date, card_num, account_num, valid_to, client, last_name,
               first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone, oper_type, amt,
               oper_result, terminal, terminal_type, terminal_city, terminal_address FROM card_feed) d
  GROUP BY source_file, trans_id HAVING count(*) > 1
), broken AS (
  SELECT source_file, trans_id, unnest(list_filter([
      CASE WHEN trans_id IS NULL THEN 'not_null_trans_id' END,
      CASE WHEN trans_date IS NULL THEN 'not_null_trans_date' END,
      CASE WHEN card_num IS NULL THEN 'not_null_card_num' END,
      CASE WHEN account_num IS NULL THEN 'not_null_account_num' END,
      CASE WHEN valid_to IS NULL THEN 'not_null_valid_to' END,
      CASE WHEN client IS NULL THEN 'not_null_client' END,
      CASE WHEN last_name IS NULL THEN 'not_null_last_name' END,
      CASE WHEN first_name IS NULL THEN 'not_null_first_name' END,
      CASE WHEN patronymic IS NULL THEN 'not_null_patronymic' END,
      CASE WHEN date_of_birth IS NULL THEN 'not_null_date_of_birth' END,
      CASE WHEN passport_num IS NULL THEN 'not_null_passport_num' END,
      CASE WHEN passport_valid_to IS NULL THEN 'not_null_passport_valid_to' END,
      CASE WHEN terminal IS NULL THEN 'not_null_terminal' END,
      CASE WHEN terminal_type IS NULL THEN 'not_null_terminal_type' END,
      CASE WHEN terminal_city IS NULL THEN 'not_null_terminal_city' END,
      CASE WHEN terminal_address IS NULL THEN 'not_null_terminal_address' END,
      CASE WHEN length(trans_id) > 9 THEN 'length_trans_id' END,
      CASE WHEN length(card_num) > 20 THEN 'length_card_num' END,
      CASE WHEN length(account_num) > 20 THEN 'length_account_num' END,
      CASE WHEN length(client) > 7 THEN 'length_client' END,
      CASE WHEN length(last_name) > 30 THEN 'length_last_name' END,
      CASE WHEN length(first_name) > 30 THEN 'length_first_name' END,
      CASE WHEN length(patronymic) > 30 THEN 'length_patronymic' END,
      CASE WHEN length(passport_num) > 10 THEN 'length_passport_num' END,
      CASE WHEN length(phone) > 15 THEN 'length_phone' END,
      CASE WHEN length(oper_type) > 20 THEN 'length_oper_type' END,
      CASE WHEN length(oper_result) > 20 THEN 'length_oper_result' END,
      CASE WHEN length(terminal) > 8 THEN 'length_terminal' END,
      CASE WHEN length(terminal_type) > 3 THEN 'length_terminal_type' END,
      CASE WHEN length(terminal_city) > 30 THEN 'length_terminal_city' END,
      CASE WHEN length(terminal_address) > 60 THEN 'length_terminal_address' END,
      CASE WHEN oper_type NOT IN ('Оплата', 'Снятие', 'Пополнение') THEN 'oper_type_enum' END,
      CASE WHEN oper_result NOT IN ('Успешно', 'Отказ') THEN 'oper_result_enum' END,
      CASE WHEN NOT (amt > 0) THEN 'amt_positive' END,
      CASE WHEN NOT starts_with(phone, '+7') THEN 'phone_prefix' END,
      CASE WHEN NOT (trans_date >= p_start AND trans_date < p_end) THEN 'date_in_period' END
    ], lambda x: x IS NOT NULL)) AS rule
  FROM rows
  UNION ALL
  SELECT f.source_file, f.trans_id, 'conflicting_id' AS rule
  FROM card_feed f JOIN conflicts c
    ON f.source_file = c.source_file AND f.trans_id IS NOT DISTINCT FROM c.trans_id
)
SELECT source_file, trans_id, rule, count(*) AS rows FROM broken GROUP BY ALL
