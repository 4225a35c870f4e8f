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
i0 AS (
  SELECT ItemNumber, CAST(SUM(Margin) AS DECIMAL(38,8)) AS Margin,
         CAST(SUM(UnitPrice) AS DOUBLE) / COUNT(UnitPrice) AS UnitPrice,
         CAST(SUM(UnitCost) AS DOUBLE) / COUNT(UnitCost) AS UnitCost,
         CAST(COALESCE(SUM(QuantitySold), 0) AS DECIMAL(28,4)) AS QuantitySold
  FROM s WHERE ItemNumber IS NOT NULL GROUP BY ItemNumber
),
i AS (
  SELECT *, CAST(Margin AS DOUBLE) / NULLIF(UnitPrice * CAST(QuantitySold AS DOUBLE), 0) * 100 AS MarginPct,
         CASE WHEN Margin <= 0 THEN 'Loss' WHEN Margin <= 1000 THEN 'Low' WHEN Margin IS NOT NULL THEN 'High' END AS Profitability
  FROM i0
),
p AS (
  SELECT ItemNumber, Margin, CASE WHEN Margin > 0 THEN Margin ELSE 0 END AS pos FROM i
),
r AS (
  SELECT *, COALESCE(SUM(pos) OVER (ORDER BY Margin DESC NULLS LAST, ItemNumber
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         SUM(pos) OVER () AS total
  FROM p
)
SELECT ItemNumber, Margin, CAST(before AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS CumulativeShareBefore,
       CASE WHEN pos <= 0 OR total = 0 THEN 'C' WHEN before < 0.8 * total THEN 'A'
            WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS ABCClassification
FROM r
