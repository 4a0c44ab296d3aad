-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)])
            AS passage
    FROM document_words
), removed AS (
    SELECT DISTINCT doc_id, start + step AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1), range(35) AS s (step)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM document_words
    ) ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM document_words LEFT JOIN kept USING (doc_id)
