-- Transactions loaded only once spelling (case, outer white space) and phone format are repaired.
WITH before AS ({{new_transactions}}),
after AS (
  WITH card_feed AS (
    SELECT * REPLACE (
      CASE lower(regexp_replace(oper_type, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
        WHEN 'оплата' THEN 'Оплата' WHEN 'снятие' THEN 'Снятие' WHEN 'пополнение' THEN 'Пополнение' ELSE oper_type END AS oper_type,
      CASE lower(regexp_replace(oper_result, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
        WHEN 'успешно' THEN 'Успешно' WHEN 'отказ' THEN 'Отказ' ELSE oper_result END AS oper_result,
      CASE WHEN regexp_full_match(phone, '8[0-9]{10}') THEN '+7' || phone[2:] ELSE phone END AS phone)
    FROM main.card_feed
  )
  SELECT * FROM ({{new_transactions}})
)
SELECT * FROM after WHERE trans_id NOT IN (SELECT trans_id FROM before)
