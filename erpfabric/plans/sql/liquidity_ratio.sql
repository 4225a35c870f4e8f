WITH m AS (
  SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
         make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
         CAST(COALESCE(SUM(VALUE), 0) AS DECIMAL(28,4)) AS Amount, MAX(CURRENCY) AS Currency
  FROM balances WHERE SCENARIO = 'ACTUAL'
  GROUP BY ALL
)
SELECT Entity, Period,
       CAST(COALESCE(SUM(Amount) FILTER (WHERE a.ACCOUNT_TYPE = 'CURRENT_ASSET'), 0) AS DECIMAL(28,4)) AS CurrentAssets,
       CAST(COALESCE(SUM(Amount) FILTER (WHERE a.ACCOUNT_TYPE = 'CURRENT_LIABILITY'), 0) AS DECIMAL(28,4)) AS CurrentLiabilities,
       CAST(COALESCE(SUM(Amount) FILTER (WHERE a.ACCOUNT_TYPE = 'CURRENT_ASSET'), 0) AS DOUBLE)
         / NULLIF(CAST(COALESCE(SUM(Amount) FILTER (WHERE a.ACCOUNT_TYPE = 'CURRENT_LIABILITY'), 0) AS DOUBLE), 0) AS LiquidityRatio
FROM m JOIN accounts a ON m.AccountCode = a.ACCOUNT_ID
WHERE a.ACCOUNT_TYPE IN ('CURRENT_ASSET', 'CURRENT_LIABILITY')
GROUP BY Entity, Period
