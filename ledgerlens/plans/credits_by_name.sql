-- Credit per name and currency in a month; rows without credits under the empty name.
SELECT currency, COALESCE(credit.name, '') AS credit_name, COUNT(*) AS entries,
       CAST(ROUND(SUM(COALESCE(CAST(CAST(credit.amount AS VARCHAR) AS DECIMAL(27,15)), 0)), 2) AS DOUBLE) AS credit_amount
FROM (SELECT currency, UNNEST(CASE WHEN len(credits) > 0 THEN credits ELSE [NULL::STRUCT(name VARCHAR, amount DOUBLE)] END) AS credit FROM cost_lines WHERE invoice.month = '@month')
GROUP BY 1, 2
