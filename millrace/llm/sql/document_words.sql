-- Each document with its list of words. A null text is empty.
SELECT doc_id, coalesce(text, '') AS content,
    regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
FROM documents
