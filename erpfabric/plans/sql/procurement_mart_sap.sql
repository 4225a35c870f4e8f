WITH h AS (
  SELECT DISTINCT EBELN, LIFNR, BEDAT FROM ekko
  WHERE BSART IN ('NB', 'ZNB') AND AEDAT >= '20240101'
),
x AS (
  SELECT DISTINCT 'SAP' AS Source, h.EBELN AS PurchaseOrder, h.LIFNR AS Vendor, p.MATNR AS Item,
         CAST(p.MENGE AS DECIMAL(18,4)) AS Quantity, CAST(p.NETPR AS DECIMAL(18,4)) AS UnitPrice,
         CAST(try_strptime(h.BEDAT, '%Y%m%d') AS DATE) AS OrderDate,
         CAST(try_strptime(s.EINDT, '%Y%m%d') AS DATE) AS DeliveryDate
  FROM h
  JOIN ekpo p ON h.EBELN = p.EBELN
  LEFT JOIN eket s ON p.EBELN = s.EBELN AND p.EBELP = s.EBELP
  WHERE p.LOEKZ = ''
),
a AS (
  SELECT Source, PurchaseOrder, Item,
         CAST(COALESCE(SUM(Quantity), 0) AS DECIMAL(28,4)) AS Quantity,
         CAST(SUM(UnitPrice) AS DOUBLE) / NULLIF(COUNT(UnitPrice), 0) AS UnitPrice,
         MAX(DeliveryDate) AS DeliveryDate
  FROM x WHERE Item IS NOT NULL
  GROUP BY Source, PurchaseOrder, Item
)
SELECT Source, PurchaseOrder, Item, Quantity, UnitPrice, DeliveryDate,
       CAST(Quantity AS DOUBLE) * UnitPrice AS TotalCost,
       CAST(DeliveryDate - DATE '2025-02-20' - 1 AS BIGINT) AS DaysToDelivery,
       AVG(CAST(Quantity AS DOUBLE) * UnitPrice) OVER (
         ORDER BY PurchaseOrder, Item ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS CostTrend
FROM a
