WITH coverage AS (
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
),
sap_items AS (
WITH h AS (
  SELECT DISTINCT EBELN, LIFNR, BEDAT FROM ekko
  WHERE BSART IN ('NB', 'ZNB') AND AEDAT >= '20240101'
),
x AS (
  SELECT DISTINCT 'SAP' AS Source, h.EBELN AS PurchaseOrder, p.EBELP, h.LIFNR AS Vendor, p.MATNR AS Item,
         CAST(COALESCE(s.MENGE_ET, p.MENGE) AS DECIMAL(18,4)) AS Quantity,
         CAST(p.NETPR AS DECIMAL(18,4)) AS UnitPrice,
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
),
all_items AS (
WITH v AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS jp FROM po_feed
),
e AS (
  SELECT *, COALESCE(json_type(jp) = 'OBJECT', false) AS is_obj FROM v
),
k AS (
  SELECT *,
    CASE WHEN is_obj THEN CASE source
      WHEN 'TOTVS' THEN json_extract_string(jp, '$.NUM_PEDIDO')
      WHEN 'Datasul' THEN json_extract_string(jp, '$.COD_PEDIDO')
      WHEN 'Senior' THEN json_extract_string(jp, '$.NUMERO_PEDIDO')
      WHEN 'Teamsystem' THEN json_extract_string(jp, '$.ID_ORDINE') END END AS PurchaseOrder,
    TRY_CAST(CASE WHEN is_obj THEN CASE source
      WHEN 'TOTVS' THEN json_extract(jp, '$.SEQ_ITEM')
      WHEN 'Datasul' THEN json_extract(jp, '$.NUM_SEQ')
      WHEN 'Senior' THEN json_extract(jp, '$.SEQ_ITEM')
      WHEN 'Teamsystem' THEN json_extract(jp, '$.RIGA') END END AS BIGINT) AS LineNo
  FROM e
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source, PurchaseOrder, LineNo ORDER BY event_time DESC, event_id DESC) AS rn
  FROM k WHERE is_obj AND PurchaseOrder IS NOT NULL AND LineNo IS NOT NULL
),
cur AS (
  SELECT source, PurchaseOrder, LineNo, event_id AS EventId, event_time AS EventTime, payload AS Payload
  FROM ranked WHERE rn = 1 AND op <> 'D'
),
tot AS (
  SELECT PurchaseOrder, LineNo,
         CAST(try_strptime(json_extract_string(Payload, '$.DATA_EMISSAO'), '%Y%m%d') AS DATE) AS OrderDate,
         json_extract_string(Payload, '$.FORNECEDOR_ID') AS Vendor,
         json_extract_string(Payload, '$.COND_PAGTO') AS PaymentTerms,
         json_extract_string(Payload, '$.COD_PRODUTO') AS Item,
         CAST(json_extract_string(Payload, '$.QTD_PEDIDO') AS DECIMAL(18,4)) AS Quantity,
         CAST(json_extract_string(Payload, '$.VAL_UNITARIO') AS DECIMAL(18,4)) AS UnitPrice,
         CAST(json_extract_string(Payload, '$.QTD_ENTREGUE') AS DECIMAL(18,4)) AS DeliveredQty,
         CAST(json_extract_string(Payload, '$.DESCONTO') AS DECIMAL(18,4)) AS Discount,
         json_extract_string(Payload, '$.STATUS_PEDIDO') AS Status
  FROM cur WHERE source = 'TOTVS'
    AND json_extract_string(Payload, '$.STATUS_PEDIDO') = 'APROVADO'
    AND json_extract_string(Payload, '$.DATA_EMISSAO') >= '20240101'
),
dat AS (
  SELECT PurchaseOrder, LineNo,
         CAST(try_strptime(json_extract_string(Payload, '$.DATA_EMISSAO'), '%Y-%m-%d') AS DATE) AS OrderDate,
         json_extract_string(Payload, '$.COD_FORNEC') AS Vendor,
         json_extract_string(Payload, '$.STATUS') AS Status,
         json_extract_string(Payload, '$.COD_ITEM') AS Item,
         CAST(json_extract_string(Payload, '$.QTD_PEDIDA') AS DECIMAL(18,4)) AS Quantity,
         CAST(json_extract_string(Payload, '$.VALOR_UNITARIO') AS DECIMAL(18,4)) AS UnitPrice,
         CAST(json_extract_string(Payload, '$.QTD_ENTREGUE') AS DECIMAL(18,4)) AS DeliveredQty,
         CAST(json_extract_string(Payload, '$.DESCONTO_ITEM') AS DECIMAL(18,4)) AS DiscountPct
  FROM cur WHERE source = 'Datasul'
    AND json_extract_string(Payload, '$.STATUS') = 'APROVADO'
    AND json_extract_string(Payload, '$.DATA_EMISSAO') >= '2024-01-01'
    AND json_extract_string(Payload, '$.SITUACAO') = 'CONFIRMADO'
),
sen AS (
  SELECT PurchaseOrder, LineNo,
         CAST(try_strptime(json_extract_string(Payload, '$.DATA_EMISSAO'), '%Y-%m-%d') AS DATE) AS OrderDate,
         json_extract_string(Payload, '$.CODIGO_PRODUTO') AS Item,
         CAST(json_extract_string(Payload, '$.QUANTIDADE') AS DECIMAL(18,4)) AS Quantity,
         CAST(json_extract_string(Payload, '$.VALOR_UNITARIO') AS DECIMAL(18,4)) AS UnitPrice,
         CAST(try_strptime(json_extract_string(Payload, '$.DATA_ENTREGA'), '%Y-%m-%d') AS DATE) AS DeliveryDate,
         json_extract_string(Payload, '$.STATUS') AS Status
  FROM cur WHERE source = 'Senior'
    AND json_extract_string(Payload, '$.STATUS') = 'APROVADO'
    AND json_extract_string(Payload, '$.DATA_EMISSAO') >= '2024-01-01'
),
tea AS (
  SELECT PurchaseOrder, LineNo,
         CAST(try_strptime(json_extract_string(Payload, '$.DATA_ORDINE'), '%Y%m%d') AS DATE) AS OrderDate,
         json_extract_string(Payload, '$.CODICE_ARTICOLO') AS Item,
         CAST(json_extract_string(Payload, '$.QUANTITA') AS DECIMAL(18,4)) AS Quantity,
         CAST(json_extract_string(Payload, '$.PREZZO_UNITARIO') AS DECIMAL(18,4)) AS UnitPrice,
         CAST(try_strptime(json_extract_string(Payload, '$.DATA_CONSEGNA'), '%Y%m%d') AS DATE) AS DeliveryDate,
         json_extract_string(Payload, '$.STATO') AS Status
  FROM cur WHERE source = 'Teamsystem'
    AND json_extract_string(Payload, '$.STATO') = 'APPROVATO'
    AND json_extract_string(Payload, '$.DATA_ORDINE') >= '20240101'
),
h AS (
  SELECT DISTINCT EBELN, LIFNR, BEDAT FROM ekko
  WHERE BSART IN ('NB', 'ZNB') AND AEDAT >= '20240101'
),
sapx AS (
  SELECT h.EBELN AS PurchaseOrder, h.LIFNR AS Vendor, p.MATNR AS Item,
         CAST(p.MENGE AS DECIMAL(18,4)) AS Quantity, CAST(p.NETPR AS DECIMAL(18,4)) AS UnitPrice,
         CAST(try_strptime(h.BEDAT, '%Y%m%d') AS DATE) AS OrderDate,
         CAST(try_strptime(s.EINDT, '%Y%m%d') AS DATE) AS DeliveryDate
  FROM h JOIN ekpo p ON h.EBELN = p.EBELN
  LEFT JOIN eket s ON p.EBELN = s.EBELN AND p.EBELP = s.EBELP
  WHERE p.LOEKZ = ''
),
std AS (
  SELECT 'SAP' AS Source, PurchaseOrder, CAST(NULL AS BIGINT) AS LineNo, Item, Quantity, UnitPrice, OrderDate, DeliveryDate,
         Vendor, CAST(NULL AS DECIMAL(18,4)) AS DeliveredQty, CAST(NULL AS DECIMAL(18,4)) AS Discount,
         CAST(NULL AS DECIMAL(18,4)) AS DiscountPct, CAST(NULL AS VARCHAR) AS PaymentTerms FROM sapx
  UNION ALL
  SELECT 'TOTVS', PurchaseOrder, LineNo, Item, Quantity, UnitPrice, OrderDate, NULL, Vendor, DeliveredQty, Discount, NULL, PaymentTerms FROM tot
  UNION ALL
  SELECT 'Datasul', PurchaseOrder, LineNo, Item, Quantity, UnitPrice, OrderDate, NULL, Vendor, DeliveredQty, NULL, DiscountPct, NULL FROM dat
  UNION ALL
  SELECT 'Senior', PurchaseOrder, LineNo, Item, Quantity, UnitPrice, OrderDate, DeliveryDate, NULL, NULL, NULL, NULL, NULL FROM sen
  UNION ALL
  SELECT 'Teamsystem', PurchaseOrder, LineNo, Item, Quantity, UnitPrice, OrderDate, DeliveryDate, NULL, NULL, NULL, NULL, NULL FROM tea
),
x AS (SELECT DISTINCT * FROM std),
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
         ORDER BY PurchaseOrder, Item, Source ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS CostTrend
FROM a
),
items AS (
  SELECT Source, PurchaseOrder, Item, Quantity, DeliveryDate FROM sap_items
  UNION ALL SELECT Source, PurchaseOrder, Item, Quantity, DeliveryDate FROM all_items WHERE Source <> 'SAP'
),
got AS (
  SELECT Source, PurchaseOrder, Item, SUM(Qty) AS Qty
  FROM (SELECT DISTINCT DocId, Source, PurchaseOrder, Item, Qty FROM po_history WHERE DocType = 'GR') GROUP BY ALL
),
incoming AS (
  SELECT i.Item, CAST(date_trunc('month', DeliveryDate) AS DATE) AS Month, SUM(GREATEST(i.Quantity - COALESCE(g.Qty, 0), 0)) AS Incoming
  FROM items i LEFT JOIN got g ON i.Source = g.Source AND i.PurchaseOrder = g.PurchaseOrder AND i.Item = g.Item GROUP BY ALL
),
months AS (SELECT make_date(2025, m, 1) AS Month, day(last_day(make_date(2025, m, 1))) AS days FROM (SELECT UNNEST([7, 8, 9, 10, 11, 12]) AS m)),
r AS (
  SELECT c.Item, m.Month, c.OnHand, COALESCE(i.Incoming, 0) AS Incoming, c.DailyDemand * days AS Demand
  FROM coverage c CROSS JOIN months m LEFT JOIN incoming i ON i.Item = c.Item AND i.Month = m.Month WHERE c.OnHand IS NOT NULL
)
SELECT Item, Month, Incoming, Demand,
       CAST(OnHand AS DOUBLE) + SUM(CAST(Incoming AS DOUBLE) - Demand) OVER (PARTITION BY Item ORDER BY Month) AS ProjectedStock
FROM r
