WITH l AS (
  SELECT DISTINCT * FROM f4211 WHERE SDIVD >= '20240101' AND SDQSOL > 0
),
s AS (
  SELECT l.SDDOCO AS OrderNo, l.SDLNID AS LineNo, c.IMLITM AS ItemNumber,
         CAST(try_strptime(l.SDIVD, '%Y%m%d') AS DATE) AS InvoiceDate,
         COALESCE(l.SDSPATTN = 'PROMO', false) AS Promotion,
         CAST(CAST(l.SDUPRC AS DECIMAL(24,4)) / 10000 AS DECIMAL(24,4)) AS UnitPrice,
         CAST(CAST(c.COUNCS AS DECIMAL(24,4)) / 10000 AS DECIMAL(24,4)) AS UnitCost,
         CAST(l.SDQSOL AS DECIMAL(18,4)) AS QuantitySold,
         CAST(CAST(CAST(l.SDUPRC - c.COUNCS AS DECIMAL(19,4)) / 10000 AS DECIMAL(19,4)) * l.SDQSOL AS DECIMAL(38,8)) AS Margin
  FROM l JOIN f4105 c ON l.SDLITM = c.IMLITM
),
g AS (
  SELECT ItemNumber,
         CAST(COALESCE(SUM(QuantitySold) FILTER (WHERE Promotion), 0) AS DECIMAL(28,4)) AS PromoQty,
         CAST(COALESCE(SUM(QuantitySold) FILTER (WHERE NOT Promotion), 0) AS DECIMAL(28,4)) AS RegularQty,
         COALESCE(SUM(Margin) FILTER (WHERE Promotion), 0) AS pm,
         COALESCE(SUM(Margin) FILTER (WHERE NOT Promotion), 0) AS rm
  FROM s GROUP BY ItemNumber
),
u AS (
  SELECT ItemNumber, PromoQty, RegularQty,
         CAST(pm AS DOUBLE) / NULLIF(CAST(PromoQty AS DOUBLE), 0) AS PromoMarginPerUnit,
         CAST(rm AS DOUBLE) / NULLIF(CAST(RegularQty AS DOUBLE), 0) AS RegularMarginPerUnit
  FROM g
)
SELECT *, CASE WHEN PromoQty > 0 AND RegularQty > 0
               THEN (PromoMarginPerUnit - RegularMarginPerUnit) * CAST(PromoQty AS DOUBLE) END AS DiscountImpact
FROM u
