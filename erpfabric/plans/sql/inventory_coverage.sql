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
h AS (
  SELECT DISTINCT EBELN, LIFNR, BEDAT FROM ekko
  WHERE BSART IN ('NB', 'ZNB') AND AEDAT >= '20240101'
),
x AS (
  SELECT DISTINCT 'SAP' AS Source, h.EBELN AS PurchaseOrder, h.LIFNR AS Vendor, p.MATNR AS Item,
         CAST(p.MENGE AS DECIMAL(18,4)) AS Quantity, CAST(p.NETPR AS DECIMAL(18,4)) AS UnitPrice,
         CAST(try_strptime(h.BEDAT, '%Y%m%d') AS DATE) AS OrderDate,
         CAST(try_strptime(s.EINDT, '%Y%m%d') AS DATE) AS DeliveryDate
  FROM h JOIN ekpo p ON h.EBELN = p.EBELN
  LEFT JOIN eket s ON p.EBELN = s.EBELN AND p.EBELP = s.EBELP
  WHERE p.LOEKZ = ''
),
lt AS (
  SELECT Item, AVG(CAST(DeliveryDate - OrderDate AS DOUBLE)) AS LeadTimeDays FROM x
  WHERE OrderDate IS NOT NULL AND DeliveryDate IS NOT NULL GROUP BY Item
),
mo AS (
  SELECT ItemNumber, date_trunc('month', InvoiceDate) AS mth, SUM(QuantitySold) AS q FROM s GROUP BY ALL
),
d AS (
  SELECT ItemNumber, CAST(SUM(q) AS DOUBLE) / 547 AS DailyDemand, 1.5 * CAST(SUM(q) AS DOUBLE) / COUNT(q) AS SafetyStock
  FROM mo GROUP BY ItemNumber
),
r AS (
  SELECT d.ItemNumber, DailyDemand, DailyDemand * LeadTimeDays + SafetyStock AS ReorderPoint
  FROM d LEFT JOIN lt ON d.ItemNumber = lt.Item
),
st AS (
  SELECT Item, MAX(Period) FILTER (OnHand IS NOT NULL) AS StockPeriod FROM stock_levels WHERE Item IS NOT NULL GROUP BY Item
),
oh AS (
  SELECT st.Item, StockPeriod, MAX(l.OnHand) AS OnHand
  FROM st LEFT JOIN stock_levels l ON l.Item = st.Item AND l.Period = st.StockPeriod GROUP BY ALL
)
SELECT COALESCE(oh.Item, r.ItemNumber) AS Item, StockPeriod, OnHand, COALESCE(DailyDemand, 0) AS DailyDemand,
       CAST(OnHand AS DOUBLE) / NULLIF(DailyDemand, 0) AS CoverageDays, ReorderPoint,
       CAST(OnHand AS DOUBLE) < ReorderPoint AS BelowReorderPoint
FROM oh FULL JOIN r ON oh.Item = r.ItemNumber
