WITH dates AS (
    SELECT table_name, column_name, @clean(raw) AS written, @date(raw) AS parsed
    FROM @staged_cells WHERE column_name ILIKE 'fecha%'
)
SELECT table_name, column_name,
    CASE
        WHEN written IS NULL THEN 'missing'
        WHEN parsed IS NULL THEN 'unreadable'
        WHEN written LIKE '%.%' THEN 'Y-m-dTH:M:S.f'
        WHEN written LIKE '%T%' THEN 'Y-m-dTH:M:S'
        WHEN regexp_matches(written, '^\d{4}-') THEN 'Y-m-d'
        WHEN regexp_matches(written, '^\d{4}/') THEN 'Y/m/d'
        WHEN written LIKE '%-%' THEN 'd-m-Y'
        ELSE 'd/m/Y'
    END AS format,
    count(*) AS n_rows, min(parsed) AS earliest, max(parsed) AS latest
FROM dates GROUP BY ALL
