WITH h AS (
  SELECT DISTINCT EBELN, LIFNR, BEDAT FROM ekko
  WHERE BSART IN ('NB', 'ZNB') AND AEDAT >= '20240101'
),
x AS (
  SELECT CAST(p.MENGE AS DECIMAL(18,4)) AS Quantity, CAST(p.NETPR AS DECIMAL(18,4)) AS UnitPrice
  FROM h
  JOIN ekpo p ON h.EBELN = p.EBELN
  LEFT JOIN eket s ON p.EBELN = s.EBELN AND p.EBELP = s.EBELP
  WHERE p.LOEKZ = ''
),
c AS (
  SELECT COUNT(*) FILTER (WHERE Quantity < 0 OR Quantity > 1000000) AS r,
         COUNT(*) FILTER (WHERE UnitPrice IS NULL) AS n
  FROM x
)
SELECT 'Quantity' AS "Column", 'range' AS Rule, CAST(r AS BIGINT) AS Violations, r = 0 AS Passed FROM c
UNION ALL
SELECT 'UnitPrice', 'not_null', CAST(n AS BIGINT), n = 0 FROM c
