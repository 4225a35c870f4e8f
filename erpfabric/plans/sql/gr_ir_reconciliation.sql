WITH d AS (SELECT DISTINCT * FROM po_history),
s AS (
  SELECT Source, PurchaseOrder, Item,
         CAST(COALESCE(SUM(Amount) FILTER (WHERE DocType = 'GR'), 0) AS DECIMAL(28,4)) AS ReceivedAmount,
         CAST(COALESCE(SUM(Amount) FILTER (WHERE DocType = 'IR'), 0) AS DECIMAL(28,4)) AS InvoicedAmount
  FROM d GROUP BY ALL
)
SELECT *, CAST(ReceivedAmount - InvoicedAmount AS DECIMAL(28,4)) AS Accrual,
       CASE WHEN ReceivedAmount = InvoicedAmount THEN 'matched'
            WHEN ReceivedAmount > InvoicedAmount THEN 'received_not_invoiced' ELSE 'invoiced_not_received' END AS Status
FROM s
