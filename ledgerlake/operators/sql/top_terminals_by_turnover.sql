-- Ten terminals with the highest successful turnover per normalised city.
WITH loaded AS ({{new_transactions}}),
per AS (SELECT lower(trim(terminal_city)) AS city, terminal, sum(amt)::DECIMAL(28,2) AS turnover
        FROM loaded WHERE oper_result = 'Успешно' AND amt IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY turnover DESC, terminal) AS rank FROM per)
SELECT city, rank::INTEGER AS rank, terminal, turnover FROM ranked WHERE rank <= 10
