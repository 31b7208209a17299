WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents
), sets AS (
  SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
                                FOR i IN range(1, greatest(len(words) - 2, 2))
                                IF len(words) > 0]) AS shingles
  FROM texts
), postings AS (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
  SELECT one.doc_id AS one, other.doc_id AS other
  FROM postings AS one JOIN postings AS other USING (shingle)
  GROUP BY one.doc_id, other.doc_id, one.size, other.size
  HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS target FROM documents
  UNION
  SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
