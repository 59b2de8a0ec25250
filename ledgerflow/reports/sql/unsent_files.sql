-- The accepted inbox files that are not in the sent ledger.
SELECT *
FROM {{route_by_size}}
WHERE {{is_accepted}} AND path NOT IN (SELECT path FROM {{ledger_entries}} WHERE ledger = 'sent')
