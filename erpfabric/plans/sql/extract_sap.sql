WITH h AS (
  SELECT DISTINCT EBELN, LIFNR, BEDAT FROM ekko
  WHERE BSART IN ('NB', 'ZNB') AND AEDAT >= '20240101'
)
SELECT 'SAP' AS Source, h.EBELN AS PurchaseOrder, h.LIFNR AS Vendor, p.MATNR AS Item,
       CAST(p.MENGE AS DECIMAL(18,4)) AS Quantity, CAST(p.NETPR AS DECIMAL(18,4)) AS UnitPrice,
       CAST(try_strptime(h.BEDAT, '%Y%m%d') AS DATE) AS OrderDate,
       CAST(try_strptime(s.EINDT, '%Y%m%d') AS DATE) AS DeliveryDate
FROM h
JOIN ekpo p ON h.EBELN = p.EBELN
LEFT JOIN eket s ON p.EBELN = s.EBELN AND p.EBELP = s.EBELP
WHERE p.LOEKZ = ''
