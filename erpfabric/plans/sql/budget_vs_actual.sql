WITH s AS (
  SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
         make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
         CAST(CASE WHEN COUNT(*) FILTER (WHERE SCENARIO = 'ACTUAL') > 0
              THEN COALESCE(SUM(VALUE) FILTER (WHERE SCENARIO = 'ACTUAL'), 0) END AS DECIMAL(28,4)) AS Actual,
         CAST(CASE WHEN COUNT(*) FILTER (WHERE SCENARIO = 'BUDGET') > 0
              THEN COALESCE(SUM(VALUE) FILTER (WHERE SCENARIO = 'BUDGET'), 0) END AS DECIMAL(28,4)) AS Budget
  FROM balances WHERE SCENARIO IN ('ACTUAL', 'BUDGET', 'FORECAST')
  GROUP BY ALL
)
SELECT AccountCode, Entity, Period, Actual, Budget,
       CAST(Actual - Budget AS DECIMAL(28,4)) AS BudgetvsActual,
       CAST(Actual - Budget AS DOUBLE) / NULLIF(CAST(Budget AS DOUBLE), 0) * 100 AS GapPct
FROM s WHERE Actual IS NOT NULL AND Budget IS NOT NULL
