SELECT 'ekko' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM ekko) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('EBELN', COUNT(*) FILTER (WHERE "EBELN" IS NULL)), ('BSART', COUNT(*) FILTER (WHERE "BSART" IS NULL)), ('BEDAT', COUNT(*) FILTER (WHERE "BEDAT" IS NULL)), ('AEDAT', COUNT(*) FILTER (WHERE "AEDAT" IS NULL)), ('LIFNR', COUNT(*) FILTER (WHERE "LIFNR" IS NULL)), ('WAERS', COUNT(*) FILTER (WHERE "WAERS" IS NULL))]) AS c FROM ekko) u
UNION ALL
SELECT 'ekpo' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM ekpo) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('EBELN', COUNT(*) FILTER (WHERE "EBELN" IS NULL)), ('EBELP', COUNT(*) FILTER (WHERE "EBELP" IS NULL)), ('MATNR', COUNT(*) FILTER (WHERE "MATNR" IS NULL)), ('TXZ01', COUNT(*) FILTER (WHERE "TXZ01" IS NULL)), ('MENGE', COUNT(*) FILTER (WHERE "MENGE" IS NULL)), ('MEINS', COUNT(*) FILTER (WHERE "MEINS" IS NULL)), ('NETPR', COUNT(*) FILTER (WHERE "NETPR" IS NULL)), ('LOEKZ', COUNT(*) FILTER (WHERE "LOEKZ" IS NULL))]) AS c FROM ekpo) u
UNION ALL
SELECT 'eket' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM eket) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('EBELN', COUNT(*) FILTER (WHERE "EBELN" IS NULL)), ('EBELP', COUNT(*) FILTER (WHERE "EBELP" IS NULL)), ('ETENR', COUNT(*) FILTER (WHERE "ETENR" IS NULL)), ('EINDT', COUNT(*) FILTER (WHERE "EINDT" IS NULL)), ('MENGE_ET', COUNT(*) FILTER (WHERE "MENGE_ET" IS NULL)), ('WEMNG', COUNT(*) FILTER (WHERE "WEMNG" IS NULL))]) AS c FROM eket) u
UNION ALL
SELECT 'po_feed' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM po_feed) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('event_id', COUNT(*) FILTER (WHERE "event_id" IS NULL)), ('source', COUNT(*) FILTER (WHERE "source" IS NULL)), ('op', COUNT(*) FILTER (WHERE "op" IS NULL)), ('event_time', COUNT(*) FILTER (WHERE "event_time" IS NULL)), ('ingest_time', COUNT(*) FILTER (WHERE "ingest_time" IS NULL)), ('payload', COUNT(*) FILTER (WHERE "payload" IS NULL))]) AS c FROM po_feed) u
UNION ALL
SELECT 'po_history' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM po_history) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('DocId', COUNT(*) FILTER (WHERE "DocId" IS NULL)), ('Source', COUNT(*) FILTER (WHERE "Source" IS NULL)), ('PurchaseOrder', COUNT(*) FILTER (WHERE "PurchaseOrder" IS NULL)), ('Item', COUNT(*) FILTER (WHERE "Item" IS NULL)), ('DocType', COUNT(*) FILTER (WHERE "DocType" IS NULL)), ('PostingDate', COUNT(*) FILTER (WHERE "PostingDate" IS NULL)), ('Qty', COUNT(*) FILTER (WHERE "Qty" IS NULL)), ('RejectedQty', COUNT(*) FILTER (WHERE "RejectedQty" IS NULL)), ('Amount', COUNT(*) FILTER (WHERE "Amount" IS NULL)), ('PaymentDate', COUNT(*) FILTER (WHERE "PaymentDate" IS NULL))]) AS c FROM po_history) u
UNION ALL
SELECT 'vendor_master' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM vendor_master) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('Source', COUNT(*) FILTER (WHERE "Source" IS NULL)), ('VendorId', COUNT(*) FILTER (WHERE "VendorId" IS NULL)), ('VendorName', COUNT(*) FILTER (WHERE "VendorName" IS NULL)), ('SortKey', COUNT(*) FILTER (WHERE "SortKey" IS NULL)), ('Country', COUNT(*) FILTER (WHERE "Country" IS NULL)), ('Category', COUNT(*) FILTER (WHERE "Category" IS NULL)), ('Rating', COUNT(*) FILTER (WHERE "Rating" IS NULL)), ('Blocked', COUNT(*) FILTER (WHERE "Blocked" IS NULL)), ('PaymentTerms', COUNT(*) FILTER (WHERE "PaymentTerms" IS NULL))]) AS c FROM vendor_master) u
UNION ALL
SELECT 'f4105' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM f4105) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('IMLITM', COUNT(*) FILTER (WHERE "IMLITM" IS NULL)), ('IMDSC1', COUNT(*) FILTER (WHERE "IMDSC1" IS NULL)), ('COUNCS', COUNT(*) FILTER (WHERE "COUNCS" IS NULL)), ('LANL', COUNT(*) FILTER (WHERE "LANL" IS NULL)), ('MOH', COUNT(*) FILTER (WHERE "MOH" IS NULL)), ('CSTD', COUNT(*) FILTER (WHERE "CSTD" IS NULL)), ('FIXC', COUNT(*) FILTER (WHERE "FIXC" IS NULL)), ('TXR', COUNT(*) FILTER (WHERE "TXR" IS NULL))]) AS c FROM f4105) u
UNION ALL
SELECT 'f4211' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM f4211) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('SDDOCO', COUNT(*) FILTER (WHERE "SDDOCO" IS NULL)), ('SDLNID', COUNT(*) FILTER (WHERE "SDLNID" IS NULL)), ('SDDCTO', COUNT(*) FILTER (WHERE "SDDCTO" IS NULL)), ('SDLITM', COUNT(*) FILTER (WHERE "SDLITM" IS NULL)), ('SDUPRC', COUNT(*) FILTER (WHERE "SDUPRC" IS NULL)), ('SDQSOL', COUNT(*) FILTER (WHERE "SDQSOL" IS NULL)), ('SDIVD', COUNT(*) FILTER (WHERE "SDIVD" IS NULL)), ('SDSPATTN', COUNT(*) FILTER (WHERE "SDSPATTN" IS NULL))]) AS c FROM f4211) u
UNION ALL
SELECT 'stock_levels' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM stock_levels) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('Item', COUNT(*) FILTER (WHERE "Item" IS NULL)), ('Period', COUNT(*) FILTER (WHERE "Period" IS NULL)), ('OnHand', COUNT(*) FILTER (WHERE "OnHand" IS NULL))]) AS c FROM stock_levels) u
UNION ALL
SELECT 'balances' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM balances) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('ACCOUNT', COUNT(*) FILTER (WHERE "ACCOUNT" IS NULL)), ('YEAR', COUNT(*) FILTER (WHERE "YEAR" IS NULL)), ('PERIOD', COUNT(*) FILTER (WHERE "PERIOD" IS NULL)), ('ENTITY', COUNT(*) FILTER (WHERE "ENTITY" IS NULL)), ('SCENARIO', COUNT(*) FILTER (WHERE "SCENARIO" IS NULL)), ('CUSTOM1', COUNT(*) FILTER (WHERE "CUSTOM1" IS NULL)), ('CURRENCY', COUNT(*) FILTER (WHERE "CURRENCY" IS NULL)), ('VALUE', COUNT(*) FILTER (WHERE "VALUE" IS NULL))]) AS c FROM balances) u
UNION ALL
SELECT 'accounts' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM accounts) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('ACCOUNT_ID', COUNT(*) FILTER (WHERE "ACCOUNT_ID" IS NULL)), ('DESCRIPTION', COUNT(*) FILTER (WHERE "DESCRIPTION" IS NULL)), ('ACCOUNT_TYPE', COUNT(*) FILTER (WHERE "ACCOUNT_TYPE" IS NULL)), ('PARENT', COUNT(*) FILTER (WHERE "PARENT" IS NULL))]) AS c FROM accounts) u
UNION ALL
SELECT 'fx_rates' AS TableName, u.c[1] AS ColumnName, CAST((SELECT COUNT(*) FROM fx_rates) AS BIGINT) AS Rows, CAST(u.c[2] AS BIGINT) AS Nulls
FROM (SELECT unnest([('Currency', COUNT(*) FILTER (WHERE "Currency" IS NULL)), ('ValidFrom', COUNT(*) FILTER (WHERE "ValidFrom" IS NULL)), ('RateToUSD', COUNT(*) FILTER (WHERE "RateToUSD" IS NULL))]) AS c FROM fx_rates) u
