WITH m AS (
  SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
         make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
         CAST(COALESCE(SUM(VALUE), 0) AS DECIMAL(28,4)) AS Amount, MAX(CURRENCY) AS Currency
  FROM balances WHERE SCENARIO = 'ACTUAL'
  GROUP BY ALL
),
w AS (
  SELECT *, CASE WHEN starts_with(AccountCode, 'AR') THEN -1
                 WHEN starts_with(AccountCode, 'INV') THEN -1
                 WHEN starts_with(AccountCode, 'AP') THEN 1 END AS sgn
  FROM m
),
ch AS (
  SELECT Entity, Period, sgn,
         Amount - LAG(Amount) OVER (PARTITION BY AccountCode, Entity ORDER BY Period) AS change
  FROM w WHERE sgn IS NOT NULL
)
SELECT Entity, Period, CAST(COUNT(*) AS BIGINT) AS Accounts,
       CAST(SUM(sgn * change) AS DECIMAL(28,4)) AS CashFlowOps
FROM ch WHERE change IS NOT NULL
GROUP BY Entity, Period
