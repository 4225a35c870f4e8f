WITH m AS (
  SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
         make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
         CAST(COALESCE(SUM(VALUE), 0) AS DECIMAL(28,4)) AS Amount, MAX(CURRENCY) AS Currency
  FROM balances WHERE SCENARIO = 'ACTUAL'
  GROUP BY ALL
)
SELECT AccountCode, Entity, Period, Amount,
       CAST(Amount - LAG(Amount) OVER w AS DOUBLE) / NULLIF(CAST(LAG(Amount) OVER w AS DOUBLE), 0) * 100 AS VariancePct
FROM m
WINDOW w AS (PARTITION BY AccountCode, Entity ORDER BY Period)
