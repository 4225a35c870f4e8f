WITH ir AS (SELECT DISTINCT * FROM po_history WHERE DocType = 'IR'),
delay AS (
  SELECT Source, CAST(FLOOR(AVG(PaymentDate - PostingDate)) AS INTEGER) AS days FROM ir GROUP BY Source
),
cur AS (SELECT EBELN, MIN(WAERS) AS WAERS FROM ekko GROUP BY EBELN),
flows AS (
  SELECT DueDate AS d, Currency, OpenAmount AS i, NULL AS o
  FROM (SELECT DISTINCT * FROM receivables) WHERE OpenAmount IS NOT NULL
  UNION ALL
  SELECT COALESCE(PaymentDate, PostingDate + days), WAERS, NULL, Amount
  FROM ir LEFT JOIN delay USING (Source) LEFT JOIN cur ON ir.Source = 'SAP' AND cur.EBELN = ir.PurchaseOrder
  WHERE PaymentDate IS NULL OR PaymentDate > DATE '2025-06-30'
)
SELECT CAST(date_trunc('month', GREATEST(COALESCE(d, DATE '2025-06-30'), DATE '2025-06-30')) AS DATE) AS Month, Currency,
       CAST(COALESCE(SUM(i), 0) AS DECIMAL(28,4)) AS Inflow, CAST(COALESCE(SUM(o), 0) AS DECIMAL(28,4)) AS Outflow,
       CAST(COALESCE(SUM(i), 0) - COALESCE(SUM(o), 0) AS DECIMAL(28,4)) AS Net
FROM flows GROUP BY 1, 2
