SELECT ACCOUNT AS AccountCode, ENTITY AS Entity,
       make_date(TRY_CAST(YEAR AS INTEGER), TRY_CAST(PERIOD AS INTEGER), 1) AS Period,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE SCENARIO = 'ACTUAL') > 0
            THEN COALESCE(SUM(VALUE) FILTER (WHERE SCENARIO = 'ACTUAL'), 0) END AS DECIMAL(28,4)) AS Actual,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE SCENARIO = 'BUDGET') > 0
            THEN COALESCE(SUM(VALUE) FILTER (WHERE SCENARIO = 'BUDGET'), 0) END AS DECIMAL(28,4)) AS Budget,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE SCENARIO = 'FORECAST') > 0
            THEN COALESCE(SUM(VALUE) FILTER (WHERE SCENARIO = 'FORECAST'), 0) END AS DECIMAL(28,4)) AS Forecast
FROM balances
WHERE SCENARIO IN ('ACTUAL', 'BUDGET', 'FORECAST')
GROUP BY ALL
