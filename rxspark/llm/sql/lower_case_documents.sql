-- The documents with A-Z, and no other letters, in lower case. A null text is empty.
SELECT doc_id, lang, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM documents
