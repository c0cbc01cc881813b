WITH payloads AS (SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages),
held AS (
  SELECT *, CASE WHEN octet_length(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS holder
  FROM payloads)
SELECT page_id, octet_length(payload) AS payload_bytes, sha1(payload) AS payload_digest,
  CASE WHEN holder <> page_id THEN 'revisit' ELSE 'response' END AS record_type, nullif(holder, page_id) AS refers_to
FROM held
