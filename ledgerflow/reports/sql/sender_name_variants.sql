-- Normal names with several spellings. DuckDB lower-cases letter by letter, so the dotted capital I
-- and the final sigma, which Unicode treats specially, are replaced first.
WITH spellings AS (
    SELECT
        account_sender_name AS spelling,
        regexp_replace(
            replace(nfc_normalize(spelling), 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g'
        ) AS composed,
        count(*) AS n,
        sum(amount) FILTER (isfinite(amount)) AS total
    FROM txn_rows
    GROUP BY spelling
)
SELECT
    regexp_replace(trim(lower(composed), ' '), ' +', ' ', 'g') AS normal_name,
    first(spelling ORDER BY n DESC, spelling) AS main_spelling,
    count(*) AS n_spellings,
    sum(n)::BIGINT AS n_rows,
    sum(total) AS sum_amount
FROM spellings
GROUP BY normal_name
HAVING normal_name <> '' AND count(*) > 1
