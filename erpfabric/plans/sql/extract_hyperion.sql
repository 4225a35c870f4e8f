SELECT b.ACCOUNT AS AccountCode,
       make_date(TRY_CAST(b.YEAR AS INTEGER), TRY_CAST(b.PERIOD AS INTEGER), 1) AS Period,
       CAST(b.VALUE AS DECIMAL(18,4)) AS Amount, b.ENTITY AS Entity, b.SCENARIO AS Scenario,
       a.DESCRIPTION AS AccountDescription, a.ACCOUNT_TYPE AS AccountType
FROM balances b JOIN accounts a ON b.ACCOUNT = a.ACCOUNT_ID
WHERE b.YEAR IN ('2024') AND b.SCENARIO IN ('ACTUAL')
  AND (starts_with(b.ACCOUNT, 'REV') OR starts_with(b.ACCOUNT, 'EXP'))
