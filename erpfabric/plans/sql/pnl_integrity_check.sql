WITH h AS (
  SELECT b.ACCOUNT AS AccountCode, CAST(b.VALUE AS DECIMAL(18,4)) AS Amount, a.ACCOUNT_TYPE AS AccountType
  FROM balances b JOIN accounts a ON b.ACCOUNT = a.ACCOUNT_ID
  WHERE b.YEAR IN ('2024') AND b.SCENARIO IN ('ACTUAL')
    AND (starts_with(b.ACCOUNT, 'REV') OR starts_with(b.ACCOUNT, 'EXP'))
),
c AS (
  SELECT COUNT(*) FILTER (WHERE AccountType IS NULL) AS t,
         COUNT(*) FILTER (WHERE starts_with(AccountCode, 'REV') AND Amount < 0) AS r
  FROM h
)
SELECT 'null_account_type' AS "Check", CAST(t AS BIGINT) AS Violations, t = 0 AS Passed FROM c
UNION ALL
SELECT 'negative_revenue', CAST(r AS BIGINT), r = 0 FROM c
