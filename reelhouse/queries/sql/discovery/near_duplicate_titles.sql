-- The built-in edit distance counts bytes, so it only narrows the pairs down; code points decide.
WITH titles AS (
  SELECT movie_id, trim(regexp_replace(lower(title), '[\s\v\x85\pZ]+', ' ', 'g')) AS text FROM stored_movies
), close_pairs AS (
  SELECT one.movie_id, other.movie_id AS other_id, one.text AS a, other.text AS b
  FROM titles one JOIN titles other ON one.movie_id < other.movie_id AND abs(length(one.text) - length(other.text)) <= 1
  WHERE levenshtein(one.text, other.text) <= 4
)
SELECT movie_id, other_id, (a <> b)::INTEGER AS distance
FROM close_pairs
WHERE a = b OR list_bool_or([
  a[:i] = b[:i] AND (a[i + 2:] = b[i + 2:] OR a[i + 2:] = b[i + 1:] OR a[i + 1:] = b[i + 2:])
  FOR i IN range(greatest(length(a), length(b)))])
