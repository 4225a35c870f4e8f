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
ev AS (
  SELECT DISTINCT event_id AS EventId, source AS Source, op AS Op, event_time AS EventTime, PurchaseOrder, LineNo,
    CASE source WHEN 'TOTVS' THEN json_extract_string(jp, '$.COD_PRODUTO')
                WHEN 'Datasul' THEN json_extract_string(jp, '$.COD_ITEM')
                WHEN 'Senior' THEN json_extract_string(jp, '$.CODIGO_PRODUTO')
                WHEN 'Teamsystem' THEN json_extract_string(jp, '$.CODICE_ARTICOLO') END AS Item,
    CAST(CASE source WHEN 'TOTVS' THEN json_extract_string(jp, '$.QTD_PEDIDO')
                     WHEN 'Datasul' THEN json_extract_string(jp, '$.QTD_PEDIDA')
                     WHEN 'Senior' THEN json_extract_string(jp, '$.QUANTIDADE')
                     WHEN 'Teamsystem' THEN json_extract_string(jp, '$.QUANTITA') END AS DECIMAL(18,4)) AS Quantity,
    CAST(CASE source WHEN 'TOTVS' THEN json_extract_string(jp, '$.VAL_UNITARIO')
                     WHEN 'Datasul' THEN json_extract_string(jp, '$.VALOR_UNITARIO')
                     WHEN 'Senior' THEN json_extract_string(jp, '$.VALOR_UNITARIO')
                     WHEN 'Teamsystem' THEN json_extract_string(jp, '$.PREZZO_UNITARIO') END AS DECIMAL(18,4)) AS UnitPrice,
    CAST(CASE source WHEN 'Teamsystem' THEN try_strptime(json_extract_string(jp, '$.DATA_ORDINE'), '%Y%m%d')
                     WHEN 'TOTVS' THEN try_strptime(json_extract_string(jp, '$.DATA_EMISSAO'), '%Y%m%d')
                     ELSE try_strptime(json_extract_string(jp, '$.DATA_EMISSAO'), '%Y-%m-%d') END AS DATE) AS OrderDate,
    CAST(CASE source WHEN 'Senior' THEN try_strptime(json_extract_string(jp, '$.DATA_ENTREGA'), '%Y-%m-%d')
                     WHEN 'Teamsystem' THEN try_strptime(json_extract_string(jp, '$.DATA_CONSEGNA'), '%Y%m%d') END AS DATE) AS DeliveryDate,
    CASE source WHEN 'TOTVS' THEN json_extract_string(jp, '$.STATUS_PEDIDO')
                WHEN 'Teamsystem' THEN json_extract_string(jp, '$.STATO')
                ELSE json_extract_string(jp, '$.STATUS') END AS Status
  FROM k WHERE is_obj AND PurchaseOrder IS NOT NULL AND LineNo IS NOT NULL AND op <> 'D'
)
SELECT * FROM ev WHERE Quantity > 0
