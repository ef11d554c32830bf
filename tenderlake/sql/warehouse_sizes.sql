-- The rows that each table of the star schema must have.
SELECT 'dim_calendario' AS tabla, 1826::BIGINT AS n
UNION ALL SELECT 'dim_sii_empresas', count(*) FROM sii_empresas WHERE length(@clean(rut)) >= 3
UNION ALL SELECT 'dim_oferentes', count(*) FROM @all_bidders WHERE length(@upper(rut_raw)) >= 3
UNION ALL SELECT 'fact_licitaciones', count(@clean(CodigoExterno)) FROM licitaciones
UNION ALL SELECT 'fact_ordenes_compra', count(@clean(ID)) FROM ordenes_compra
