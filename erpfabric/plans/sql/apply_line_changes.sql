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
  SELECT source, PurchaseOrder, LineNo, payload AS Payload FROM ranked WHERE rn = 1 AND op <> 'D'
)
SELECT * FROM cur
