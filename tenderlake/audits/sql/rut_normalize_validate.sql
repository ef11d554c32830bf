WITH texts AS (
    SELECT column_name, raw, count(*) AS n_rows FROM @staged_cells
    WHERE (column_name LIKE 'Rut%' OR column_name = 'rut_raw') AND raw IS NOT NULL GROUP BY ALL
), parts AS (
    SELECT *, @body(raw) AS cuerpo, @digit(raw) AS dv, (@body(raw)::VARCHAR)[:12] AS first_digits FROM texts
)
SELECT column_name, raw, n_rows, cuerpo, dv, printf('%05d-%s', cuerpo, dv) AS completo,
    CASE WHEN cuerpo IS NOT NULL THEN @valid(raw) END AS valido, @digit_for(first_digits) = dv AS valido_compat
FROM parts
