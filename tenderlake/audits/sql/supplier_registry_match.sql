WITH mentions AS (
    SELECT 'ordenes_compra' AS table_name, RutSucursal AS raw FROM ordenes_compra WHERE @clean(ID) IS NOT NULL
    UNION ALL SELECT 'licitaciones', RutProveedor FROM licitaciones WHERE @clean(CodigoExterno) IS NOT NULL
    UNION ALL SELECT 'oferentes', rut_raw FROM oferentes
), looked_up AS (
    SELECT table_name, @body(raw) AS body,
        coalesce(@body(raw) IN (SELECT @plain_body(rut) FROM sii_empresas), false) AS is_listed
    FROM mentions WHERE @clean(raw) IS NOT NULL
)
SELECT table_name, count(*) AS n_rows, count(*) FILTER (is_listed) AS n_matched, 100 * n_matched / n_rows AS match_rate,
    count(DISTINCT body) AS n_suppliers, count(DISTINCT body) FILTER (NOT is_listed) AS n_unknown_suppliers
FROM looked_up GROUP BY table_name
