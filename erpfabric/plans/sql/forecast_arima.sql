WITH RECURSIVE m AS (
  SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
         make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
         CAST(COALESCE(SUM(VALUE), 0) AS DECIMAL(28,4)) AS Amount, MAX(CURRENCY) AS Currency
  FROM balances WHERE SCENARIO = 'ACTUAL'
  GROUP BY ALL
),
d AS (
  SELECT AccountCode, Entity, Period, CAST(Amount AS DOUBLE) AS y,
         CAST(Amount AS DOUBLE) - LAG(CAST(Amount AS DOUBLE)) OVER w AS d
  FROM m WINDOW w AS (PARTITION BY AccountCode, Entity ORDER BY Period)
),
p AS (
  SELECT *, LAG(d) OVER (PARTITION BY AccountCode, Entity ORDER BY Period) AS d_prev FROM d
),
f AS (
  SELECT AccountCode, Entity, COUNT(d) AS n_diff,
         REGR_SLOPE(d, d_prev) AS phi, REGR_INTERCEPT(d, d_prev) AS c,
         VAR_POP(d_prev) FILTER (WHERE d IS NOT NULL) AS v,
         ARG_MAX(y, Period) AS y_last, ARG_MAX(d, Period) AS d_last, MAX(Period) AS last_period
  FROM p GROUP BY AccountCode, Entity
),
steps AS (
  SELECT AccountCode, Entity, c, phi, last_period, 1 AS Step, c + phi * d_last AS dd, y_last + c + phi * d_last AS Forecast
  FROM f WHERE n_diff >= 3 AND phi IS NOT NULL AND v > 0
),
rec AS (
  SELECT * FROM steps
  UNION ALL
  SELECT AccountCode, Entity, c, phi, last_period, Step + 1, c + phi * dd, Forecast + c + phi * dd FROM rec WHERE Step < 6
)
SELECT AccountCode, Entity, CAST(Step AS INTEGER) AS Step,
       CAST(last_period + to_months(Step) AS DATE) AS Period, c, phi, Forecast
FROM rec
