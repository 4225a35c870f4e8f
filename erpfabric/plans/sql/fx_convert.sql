WITH m AS (
  SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
         make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
         CAST(COALESCE(SUM(VALUE), 0) AS DECIMAL(28,4)) AS Amount, MAX(CURRENCY) AS Currency
  FROM balances WHERE SCENARIO = 'ACTUAL'
  GROUP BY ALL
),
k AS (SELECT DISTINCT Currency, Period FROM m),
r AS (
  SELECT k.Currency, k.Period, f.RateToUSD AS Rate
  FROM k ASOF LEFT JOIN fx_rates f ON k.Currency = f.Currency AND k.Period >= f.ValidFrom
),
j AS (
  SELECT m.*, r.Rate,
         LAG(m.Amount) OVER w AS pa, LAG(r.Rate) OVER w AS pr
  FROM m LEFT JOIN r ON m.Currency = r.Currency AND m.Period = r.Period
  WINDOW w AS (PARTITION BY AccountCode, Entity ORDER BY m.Period)
)
SELECT AccountCode, Entity, Period, Currency, Amount, CAST(Rate AS DECIMAL(18,6)) AS Rate,
       CAST(Amount * Rate AS DECIMAL(38,10)) AS AmountUSD,
       CAST(pa * (Rate - pr) AS DECIMAL(38,10)) AS Revaluation
FROM j
