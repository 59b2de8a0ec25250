-- The non-empty pieces of each ledger's text.
SELECT ledger, path
FROM (SELECT ledger, unnest(string_split(content, ';')) AS path FROM ledger_texts)
WHERE path <> ''
