WITH facts AS (
    SELECT 'dim_sii_empresas' AS tabla, @upper(region) AS spelling, @count(numero_de_trabajadores_dependie) AS value,
        @legacy_count(numero_de_trabajadores_dependie) AS legacy_value
    FROM sii_empresas WHERE length(@clean(rut)) >= 3
    UNION ALL SELECT 'dim_oferentes', @upper(region_empresa), @amount(monto_contrato), @legacy_amount(monto_contrato)
    FROM @all_bidders WHERE length(@upper(rut_raw)) >= 3
    UNION ALL
    SELECT 'fact_licitaciones', @upper(RegionUnidad), @amount(Valor_Total_Ofertado),
        @legacy_amount(Valor_Total_Ofertado)
    FROM licitaciones WHERE @clean(CodigoExterno) IS NOT NULL
    UNION ALL
    SELECT 'fact_ordenes_compra', @upper(RegionUnidadCompra), @amount(totalLineaNeto), @legacy_amount(totalLineaNeto)
    FROM ordenes_compra WHERE @clean(ID) IS NOT NULL
), matched AS (
    SELECT *, @region(spelling) AS region, greatest(1, (
        SELECT count(*) FROM mapeo_regiones WHERE spelling IN (nombre_original, nombre_estandarizado))) AS copies
    FROM facts
)
SELECT tabla, region, count(*) AS n_rows, sum(copies)::BIGINT AS n_rows_legacy, sum(value) AS total,
    sum(legacy_value * copies) AS total_legacy
FROM matched GROUP BY tabla, region
