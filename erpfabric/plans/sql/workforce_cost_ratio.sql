WITH p AS (
  SELECT b.ENTITY, b.CUSTOM1, b.VALUE,
         make_date(TRY_CAST(b.YEAR AS INTEGER), TRY_CAST(b.PERIOD AS INTEGER), 1) AS MonthStart
  FROM balances b
  WHERE b.SCENARIO = 'ACTUAL' AND b.ACCOUNT IN (SELECT ACCOUNT_ID FROM accounts WHERE PARENT = 'PAYROLL')
)
SELECT ENTITY AS Entity, MonthStart AS Period,
       CAST(COALESCE(SUM(VALUE) FILTER (WHERE CUSTOM1 = 'PROCUREMENT'), 0) AS DECIMAL(28,4)) AS ProcurementPayroll,
       CAST(SUM(VALUE) AS DECIMAL(28,4)) AS TotalPayroll,
       CAST(COALESCE(SUM(VALUE) FILTER (WHERE CUSTOM1 = 'PROCUREMENT'), 0) AS DOUBLE) / NULLIF(CAST(SUM(VALUE) AS DOUBLE), 0) AS WorkforceCostRatio
FROM p GROUP BY ENTITY, MonthStart
