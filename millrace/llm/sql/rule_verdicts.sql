-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM document_words
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) AS s (step)
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(content, chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * n_dup_lines <= 40 * len(lines) AND 100 * n_symbols <= 10 * n_words
        AND 100 * len([w FOR w IN words IF regexp_full_match(w, '[^a-z]*[A-Z][^a-z]*')])
            <= 30 * n_words
        AND 100 * len([w FOR w IN words IF regexp_matches(w, '[A-Za-z]|[^\x00-\x7F]')])
            >= 80 * n_words
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words AS kept
FROM lined LEFT JOIN repeats USING (doc_id)
