WITH split AS (
  SELECT doc_id, item_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), item_windows AS (
  SELECT item_id, least(len(words), 10) AS size,
         unnest([array_to_string(words[start:start + 9], ' ') FOR start IN range(1, greatest(len(words) - 8, 2))]) AS phrase
  FROM split
  WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
  SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
         unnest([array_to_string(words[start:start + size - 1], ' ') FOR start IN range(1, len(words) - size + 2)]) AS phrase
  FROM split, (SELECT DISTINCT size FROM item_windows)
  WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, item_id AS item, unnest(range(first_word, first_word + size)) AS place
  FROM windows JOIN item_windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
