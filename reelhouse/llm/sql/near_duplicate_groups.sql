WITH RECURSIVE split AS (
  SELECT doc_id,
         regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
         unnest([array_to_string(words[start:start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))]) AS shingle
  FROM split
  WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
  SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
  FROM shingles one JOIN shingles other USING (shingle)
  GROUP BY ALL
), links AS (
  SELECT meetings.doc_id, other_id
  FROM meetings JOIN sizes one ON one.doc_id = meetings.doc_id JOIN sizes other ON other.doc_id = other_id
  WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
), reachable AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION
  SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
