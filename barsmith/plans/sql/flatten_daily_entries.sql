-- Every entry of each request's chosen answer, in document order, with values typed or NULL.
WITH answers AS (
  SELECT request_id, response_id, body FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM quote_responses WHERE status = 200) t WHERE rn = 1),
req AS (
  SELECT q.request_id, q.batch_id, q.stock, q.symbol_order,
         a.response_id AS response_id,
         a.body AS body
  FROM quote_requests q LEFT JOIN answers a USING (request_id)),
docs AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                  AND json_type(body, '$."Time Series (Daily)"') = 'OBJECT' THEN body END AS doc
  FROM req),
lists AS (
  SELECT request_id, stock, batch_id,
         list_zip(json_keys(doc, '$."Time Series (Daily)"'), json_extract(doc, '$."Time Series (Daily)".*')) AS l
  FROM docs WHERE doc IS NOT NULL),
raw_entries AS (
  SELECT request_id, stock, batch_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos, unnest(l) AS e FROM lists),
entries AS (
  SELECT request_id, stock, batch_id, pos, e[1] AS date_key,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(e[2], '$."1. open"') AS DOUBLE))
              THEN TRY_CAST(json_extract_string(e[2], '$."1. open"') AS DOUBLE) END AS open,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(e[2], '$."2. high"') AS DOUBLE))
              THEN TRY_CAST(json_extract_string(e[2], '$."2. high"') AS DOUBLE) END AS high,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(e[2], '$."3. low"') AS DOUBLE))
              THEN TRY_CAST(json_extract_string(e[2], '$."3. low"') AS DOUBLE) END AS low,
         CASE WHEN isfinite(TRY_CAST(json_extract_string(e[2], '$."4. close"') AS DOUBLE))
              THEN TRY_CAST(json_extract_string(e[2], '$."4. close"') AS DOUBLE) END AS close,
         CASE WHEN TRY_CAST(json_extract_string(e[2], '$."5. volume"') AS DECIMAL(38, 18)) % 1 = 0
              THEN TRY_CAST(TRY_CAST(json_extract_string(e[2], '$."5. volume"') AS DECIMAL(38, 18)) AS BIGINT) END AS volume,
         CASE WHEN regexp_full_match(e[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(TRY_STRPTIME(e[1], '%Y-%m-%d') AS TIMESTAMP) END AS day
  FROM raw_entries),
per_doc AS (
  SELECT request_id, COUNT(*) AS entries, COUNT(DISTINCT date_key) AS distinct_keys,
         COUNT(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                          OR volume IS NULL OR day IS NULL) AS bad
  FROM entries GROUP BY request_id),
decided AS (
  SELECT r.request_id, r.batch_id, r.stock, r.symbol_order, r.response_id, COALESCE(p.entries, 0) AS entries,
         CASE WHEN r.response_id IS NULL THEN 'no_answer'
              WHEN d.doc IS NULL THEN 'no_series'
              WHEN p.entries <> p.distinct_keys THEN 'repeated_date'
              WHEN p.bad > 0 THEN 'bad_entry' END AS reason
  FROM req r JOIN docs d USING (request_id) LEFT JOIN per_doc p USING (request_id))
SELECT request_id, stock, pos, date_key, open, high, low, close, volume FROM entries
