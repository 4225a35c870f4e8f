WITH sales AS (
WITH l AS (
  SELECT DISTINCT * FROM f4211 WHERE SDIVD >= '20240101' AND SDQSOL > 0
)
SELECT l.SDDOCO AS OrderNo, l.SDLNID AS LineNo, c.IMLITM AS ItemNumber,
       CAST(try_strptime(l.SDIVD, '%Y%m%d') AS DATE) AS InvoiceDate,
       COALESCE(l.SDSPATTN = 'PROMO', false) AS Promotion,
       CAST(CAST(l.SDUPRC AS DECIMAL(24,4)) / 10000 AS DECIMAL(24,4)) AS UnitPrice,
       CAST(CAST(c.COUNCS AS DECIMAL(24,4)) / 10000 AS DECIMAL(24,4)) AS UnitCost,
       CAST(l.SDQSOL AS DECIMAL(18,4)) AS QuantitySold,
       CAST(CAST(CAST(l.SDUPRC - c.COUNCS AS DECIMAL(19,4)) / 10000 AS DECIMAL(19,4)) * l.SDQSOL AS DECIMAL(38,8)) AS Margin
FROM l JOIN f4105 c ON l.SDLITM = c.IMLITM
),
h AS (
  SELECT ItemNumber, year(InvoiceDate) AS y, SUM(QuantitySold)::DOUBLE AS q, SUM(UnitPrice * QuantitySold)::DOUBLE / SUM(QuantitySold)::DOUBLE AS p, SUM(Margin) AS m
  FROM sales WHERE month(InvoiceDate) <= 6 AND year(InvoiceDate) IN (2024, 2025) GROUP BY ALL
),
j AS (
  SELECT COALESCE(b.ItemNumber, a.ItemNumber) AS ItemNumber, b.q AS q0, a.q AS q1, b.p AS p0, a.p AS p1,
         COALESCE(b.m, 0) AS m0, COALESCE(a.m, 0) AS m1, b.q IS NOT NULL AND a.q IS NOT NULL AS both_sold
  FROM (SELECT * FROM h WHERE y = 2024) b FULL JOIN (SELECT * FROM h WHERE y = 2025) a ON a.ItemNumber = b.ItemNumber
),
g AS (SELECT SUM(q1) / SUM(q0) - 1 AS g FROM j WHERE both_sold)
SELECT ItemNumber, m0 AS MarginBefore, m1 AS MarginAfter,
       CASE WHEN both_sold THEN (p1 - p0) * q1 ELSE 0 END AS PriceEffect,
       CASE WHEN both_sold THEN g * m0 ELSE 0 END AS VolumeEffect,
       CASE WHEN both_sold THEN (q1 - (1 + g) * q0) * m0 / q0 ELSE 0 END AS MixEffect,
       CASE WHEN both_sold THEN 0 ELSE m1 - m0 END AS NewOrLost
FROM j, g
