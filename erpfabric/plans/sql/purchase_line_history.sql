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
once AS (
  SELECT source, PurchaseOrder, LineNo, event_id, op, MIN(event_time) AS event_time, MIN(payload) AS payload
  FROM k WHERE is_obj AND PurchaseOrder IS NOT NULL AND LineNo IS NOT NULL GROUP BY ALL
),
-- The event in force next is found by a search instead of a window.
nxt AS (
  SELECT a.event_id, MIN(b.event_time) AS ValidTo
  FROM once a JOIN once b ON a.source = b.source AND a.PurchaseOrder = b.PurchaseOrder AND a.LineNo = b.LineNo
    AND (b.event_time, b.event_id) > (a.event_time, a.event_id)
  GROUP BY a.event_id
)
SELECT source, PurchaseOrder, LineNo, o.event_id AS EventId, event_time AS ValidFrom, ValidTo, payload AS Payload
FROM once o LEFT JOIN nxt ON o.event_id = nxt.event_id
WHERE op <> 'D' AND (ValidTo IS NULL OR ValidTo > event_time)
