WITH spellings AS (
    SELECT column_name, spelling, count(*) AS n_rows
    FROM (
        SELECT column_name, @upper(raw) AS spelling FROM @staged_cells
        WHERE column_name IN ('RegionUnidadCompra', 'RegionUnidad', 'region_empresa', 'region')
    )
    GROUP BY ALL
)
SELECT column_name, spelling,
    coalesce(max(nombre_estandarizado) FILTER (nombre_original = spelling), spelling) AS region,
    coalesce(bool_or(nombre_original = spelling), false) AS mapped, n_rows, sum(n_rows)::BIGINT AS n_rows_compat
FROM spellings LEFT JOIN mapeo_regiones ON spelling = nombre_original OR spelling = nombre_estandarizado
GROUP BY column_name, spelling, n_rows
