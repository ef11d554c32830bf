WITH cells AS (
    SELECT table_name, column_name, raw, column_name IN ('ID', 'CodigoExterno') AS is_document, @body(raw) AS body,
        @digit(raw) AS digit
    FROM @staged_cells WHERE column_name IN ('ID', 'CodigoExterno', 'rut_raw') OR column_name LIKE 'Rut%'
    UNION ALL SELECT 'sii_empresas', 'rut', rut, false, @plain_body(rut), @upper(dv) FROM sii_empresas
), classes AS (
    SELECT *, CASE WHEN @clean(raw) IS NULL THEN 1 WHEN is_document THEN 5 WHEN length(@clean(raw)) < 3 THEN 2
        WHEN body IS NULL THEN 3 WHEN @digit_for(backwards) = digit THEN 5 ELSE 4 END AS kind
    FROM (SELECT *, reverse(body::VARCHAR) AS backwards FROM cells)
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (kind = 1) AS n_missing,
    count(*) FILTER (kind = 2) AS n_short, count(*) FILTER (kind = 3) AS n_no_body,
    count(*) FILTER (kind = 4) AS n_bad_digit, count(*) FILTER (kind = 5) AS n_ok
FROM classes GROUP BY ALL
