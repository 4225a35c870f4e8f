WITH m AS (
  SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
         make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
         CAST(COALESCE(SUM(VALUE), 0) AS DECIMAL(28,4)) AS Amount, MAX(CURRENCY) AS Currency
  FROM balances WHERE SCENARIO = 'ACTUAL'
  GROUP BY ALL
),
r AS (
  SELECT Entity, Period, SUM(Amount) AS Revenue FROM m
  WHERE starts_with(AccountCode, 'REV') GROUP BY Entity, Period
),
ch AS (
  SELECT Entity, CAST(Revenue - LAG(Revenue) OVER (PARTITION BY Entity ORDER BY Period) AS DOUBLE) AS change FROM r
)
SELECT Entity, CAST(COUNT(change) AS BIGINT) AS Changes,
       CASE WHEN COUNT(change) >= 2 THEN 1.6448536 * STDDEV_SAMP(change) END AS VaR,
       CASE WHEN COUNT(change) >= 2 THEN -QUANTILE_CONT(change, 0.05) END AS HistoricalVaR
FROM ch GROUP BY Entity
