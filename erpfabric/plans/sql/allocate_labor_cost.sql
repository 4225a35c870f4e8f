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
sp AS (SELECT *, CAST(Quantity * UnitPrice AS DECIMAL(38,8)) AS Spend FROM (SELECT DISTINCT * FROM std)),
it AS (
  SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS Month, Item, CAST(SUM(Spend) AS DECIMAL(38,8)) AS ItemSpend
  FROM sp WHERE Item IS NOT NULL GROUP BY ALL HAVING SUM(Spend) > 0
),
mo AS (SELECT Month, CAST(SUM(ItemSpend) AS DECIMAL(38,8)) AS MonthSpend FROM it GROUP BY Month),
pr AS (
  SELECT b.CURRENCY, b.VALUE, make_date(TRY_CAST(b.YEAR AS INTEGER), TRY_CAST(b.PERIOD AS INTEGER), 1) AS MonthStart
  FROM balances b
  WHERE b.SCENARIO = 'ACTUAL' AND b.CUSTOM1 = 'PROCUREMENT' AND b.VALUE IS NOT NULL
    AND b.ACCOUNT IN (SELECT ACCOUNT_ID FROM accounts WHERE PARENT = 'PAYROLL')
),
rt AS (
  SELECT pr.*, f.RateToUSD AS Rate FROM pr ASOF LEFT JOIN fx_rates f ON pr.CURRENCY = f.Currency AND pr.MonthStart >= f.ValidFrom
),
pay AS (SELECT MonthStart, SUM(CAST(VALUE * Rate AS DOUBLE)) AS PayrollUSD FROM rt WHERE Rate IS NOT NULL GROUP BY MonthStart)
SELECT it.Month, it.Item, it.ItemSpend, mo.MonthSpend, COALESCE(pay.PayrollUSD, 0) AS PayrollUSD,
       COALESCE(pay.PayrollUSD, 0) * CAST(it.ItemSpend AS DOUBLE) / NULLIF(CAST(mo.MonthSpend AS DOUBLE), 0) AS AllocatedLaborCost
FROM it JOIN mo ON it.Month IS NOT DISTINCT FROM mo.Month LEFT JOIN pay ON it.Month = pay.MonthStart
