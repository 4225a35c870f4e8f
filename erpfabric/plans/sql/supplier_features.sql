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
docs AS (SELECT DISTINCT * FROM po_history),
due AS (
  SELECT Source, PurchaseOrder, Item, MAX(DeliveryDate) AS DueDate FROM std
  WHERE Item IS NOT NULL AND DeliveryDate IS NOT NULL GROUP BY ALL
),
ov AS (SELECT Source, PurchaseOrder, MAX(Vendor) AS Vendor FROM std WHERE Vendor IS NOT NULL GROUP BY ALL),
sp AS (SELECT DISTINCT * FROM std WHERE Vendor IS NOT NULL),
lm AS (
  SELECT Source, Vendor, CAST(date_trunc('month', OrderDate) AS DATE) AS Month, COUNT(*) AS Lines,
         COUNT(*) FILTER (WHERE COALESCE(Discount, 0) > 0 OR COALESCE(DiscountPct, 0) > 0) AS disc
  FROM sp WHERE OrderDate IS NOT NULL GROUP BY ALL
),
dl AS (
  SELECT ov.Source, ov.Vendor, CAST(date_trunc('month', g.PostingDate) AS DATE) AS Month,
         COUNT(*) AS del, COUNT(*) FILTER (WHERE g.PostingDate > d.DueDate) AS late,
         SUM(g.PostingDate - d.DueDate) AS delay
  FROM docs g JOIN due d ON g.Source = d.Source AND g.PurchaseOrder = d.PurchaseOrder AND g.Item = d.Item
  JOIN ov ON g.Source = ov.Source AND g.PurchaseOrder = ov.PurchaseOrder
  WHERE g.DocType = 'GR' AND g.PostingDate IS NOT NULL GROUP BY ALL
),
pm AS (
  SELECT ov.Source, ov.Vendor, CAST(date_trunc('month', i.PaymentDate) AS DATE) AS Month,
         COUNT(*) AS paid, SUM(i.PaymentDate - i.PostingDate) AS paydays
  FROM docs i JOIN ov ON i.Source = ov.Source AND i.PurchaseOrder = ov.PurchaseOrder
  WHERE i.DocType = 'IR' AND i.PaymentDate IS NOT NULL AND i.PostingDate IS NOT NULL GROUP BY ALL
),
months AS (SELECT Source, Vendor, Month FROM lm UNION SELECT Source, Vendor, Month FROM dl UNION SELECT Source, Vendor, Month FROM pm),
f AS (
  SELECT m.Source, m.Vendor, m.Month, lm.Lines,
    (SELECT COALESCE(SUM(del), 0) FROM dl x WHERE x.Source = m.Source AND x.Vendor = m.Vendor AND x.Month < m.Month) AS pdel,
    (SELECT COALESCE(SUM(late), 0) FROM dl x WHERE x.Source = m.Source AND x.Vendor = m.Vendor AND x.Month < m.Month) AS plate,
    (SELECT COALESCE(SUM(delay), 0) FROM dl x WHERE x.Source = m.Source AND x.Vendor = m.Vendor AND x.Month < m.Month) AS pdelay,
    (SELECT COALESCE(SUM(paid), 0) FROM pm x WHERE x.Source = m.Source AND x.Vendor = m.Vendor AND x.Month < m.Month) AS ppaid,
    (SELECT COALESCE(SUM(paydays), 0) FROM pm x WHERE x.Source = m.Source AND x.Vendor = m.Vendor AND x.Month < m.Month) AS ppaydays,
    (SELECT COALESCE(SUM(Lines), 0) FROM lm x WHERE x.Source = m.Source AND x.Vendor = m.Vendor AND x.Month < m.Month) AS plines,
    (SELECT COALESCE(SUM(disc), 0) FROM lm x WHERE x.Source = m.Source AND x.Vendor = m.Vendor AND x.Month < m.Month) AS pdisc
  FROM months m JOIN lm ON m.Source = lm.Source AND m.Vendor = lm.Vendor AND m.Month = lm.Month
)
SELECT f.Source, f.Vendor, f.Month, CAST(f.Lines AS BIGINT) AS Lines, CAST(pdel AS BIGINT) AS PriorDeliveries,
       CAST(plate AS DOUBLE) / NULLIF(pdel, 0) AS PriorLateRate,
       CAST(pdelay AS DOUBLE) / NULLIF(pdel, 0) AS PriorMeanDelayDays,
       CAST(ppaydays AS DOUBLE) / NULLIF(ppaid, 0) AS PriorMeanPaymentDays,
       CAST(pdisc AS DOUBLE) / NULLIF(plines, 0) AS PriorDiscountShare,
       v.Category AS VendorCategory
FROM f LEFT JOIN (SELECT DISTINCT Source, VendorId, Category FROM vendor_master) v ON f.Source = v.Source AND f.Vendor = v.VendorId
