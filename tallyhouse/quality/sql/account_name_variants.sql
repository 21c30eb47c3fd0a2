-- Each padded or lower-case spelling of an account number, beside the proper one.
WITH uses AS (
    SELECT nameOrig AS spelling, false AS listed FROM raw_transactions
    UNION ALL
    SELECT nameDest, (type = 'TRANSFER' AND isFraud = 1) IS TRUE FROM raw_transactions
), spellings AS (
    SELECT upper(regexp_extract(spelling, '[CMcm][0-9]+')) AS account,
           spelling,
           count(*) AS n_uses,
           bool_or(listed) AS listed
    FROM uses
    WHERE regexp_full_match(spelling, '[ \t]*[CMcm][0-9]+[ \t]*')
    GROUP BY spelling
)
SELECT misspelt.account,
       misspelt.spelling,
       misspelt.n_uses,
       coalesce(proper.n_uses, 0) AS n_proper_uses,
       (proper.listed AND NOT misspelt.listed) IS TRUE AS evades_watchlist
FROM spellings misspelt
LEFT JOIN spellings proper ON proper.spelling = misspelt.account
WHERE misspelt.spelling <> misspelt.account
