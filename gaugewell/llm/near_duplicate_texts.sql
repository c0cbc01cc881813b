WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest(list_transform(
    range(1, greatest(len(words) - 1, 2)), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
  FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
members AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
  SELECT one.doc_id, other.doc_id AS other_id
  FROM members AS one JOIN members AS other
    ON one.shingle = other.shingle AND 100 * least(one.size, other.size) >= 90 * greatest(one.size, other.size)
  GROUP BY one.doc_id, other.doc_id, one.size, other.size
  HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))),
reached(doc_id, other_id) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
