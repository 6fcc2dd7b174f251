-- Terminals used successfully by two or more fraud cards in the 30 days before their fraud began.
WITH loaded AS ({{new_transactions}}),
fc AS (SELECT c.card_num, min(l.trans_date) AS named, min(c.opened_at) AS opened
       FROM case_outcomes c LEFT JOIN loaded l ON l.trans_id = c.trans_id
       WHERE c.outcome = 'fraud' GROUP BY c.card_num),
st AS (SELECT card_num, coalesce(named, opened) AS f FROM fc),
ex AS (SELECT l.terminal, count(DISTINCT l.card_num) AS exposed FROM loaded l JOIN st USING (card_num)
       WHERE l.oper_result = 'Успешно' AND l.trans_date >= st.f - INTERVAL 30 DAY AND l.trans_date < st.f
       GROUP BY l.terminal HAVING count(DISTINCT l.card_num) >= 2),
al AS (SELECT terminal, count(DISTINCT card_num) AS all_cards FROM loaded GROUP BY terminal)
SELECT terminal, exposed, all_cards, exposed::DOUBLE / all_cards AS share FROM ex JOIN al USING (terminal)
