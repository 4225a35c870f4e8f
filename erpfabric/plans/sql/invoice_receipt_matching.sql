WITH docs AS (
  SELECT DISTINCT DocId, Source, PurchaseOrder, Item, DocType, PostingDate, Qty, Amount
  FROM po_history WHERE Qty > 0 AND DocType IN ('GR', 'IR')
),
spans AS (
  SELECT *, SUM(Qty) OVER (PARTITION BY Source, PurchaseOrder, Item, DocType ORDER BY PostingDate NULLS LAST, DocId) AS hi
  FROM docs
),
gr AS (SELECT *, hi - Qty AS lo FROM spans WHERE DocType = 'GR'),
ir AS (SELECT *, hi - Qty AS lo FROM spans WHERE DocType = 'IR'),
both_sides AS (
  SELECT gr.Source, gr.PurchaseOrder, gr.Item, gr.DocId AS ReceiptId, ir.DocId AS InvoiceId,
         LEAST(gr.hi, ir.hi) - GREATEST(gr.lo, ir.lo) AS Quantity
  FROM gr JOIN ir ON gr.Source = ir.Source AND gr.PurchaseOrder = ir.PurchaseOrder AND gr.Item = ir.Item
    AND gr.lo < ir.hi AND ir.lo < gr.hi
),
rest AS (
  SELECT Source, PurchaseOrder, Item, DocId AS ReceiptId, NULL AS InvoiceId,
         Qty - COALESCE((SELECT SUM(Quantity) FROM both_sides b WHERE b.ReceiptId = gr.DocId), 0) AS Quantity FROM gr
  UNION ALL
  SELECT Source, PurchaseOrder, Item, NULL, DocId,
         Qty - COALESCE((SELECT SUM(Quantity) FROM both_sides b WHERE b.InvoiceId = ir.DocId), 0) FROM ir
),
found AS (SELECT * FROM both_sides UNION ALL SELECT * FROM rest WHERE Quantity > 0)
SELECT f.Source, f.PurchaseOrder, f.Item, ReceiptId, InvoiceId, CAST(Quantity AS DECIMAL(28,4)) AS Quantity,
       CAST(gr.Amount AS DOUBLE) * CAST(Quantity AS DOUBLE) / CAST(gr.Qty AS DOUBLE) AS ReceivedAmount,
       CAST(ir.Amount AS DOUBLE) * CAST(Quantity AS DOUBLE) / CAST(ir.Qty AS DOUBLE) AS InvoicedAmount
FROM found f LEFT JOIN gr ON gr.DocId = ReceiptId LEFT JOIN ir ON ir.DocId = InvoiceId
