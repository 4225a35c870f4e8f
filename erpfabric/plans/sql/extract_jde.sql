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
