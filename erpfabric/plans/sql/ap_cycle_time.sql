SELECT DISTINCT DocId, Source, PurchaseOrder, Item, PostingDate AS InvoiceDate, PaymentDate,
       CAST(PaymentDate - PostingDate AS BIGINT) AS APCycleTime
FROM po_history WHERE DocType = 'IR'
