SELECT 'count' AS section, tabla AS item, n FROM @warehouse_sizes
UNION ALL (
    SELECT 'top_region', item, count(*) AS n
    FROM (SELECT @region(region) AS item FROM sii_empresas WHERE length(@clean(rut)) >= 3)
    WHERE item IS NOT NULL GROUP BY item ORDER BY n DESC, item LIMIT 5
)
UNION ALL (
    SELECT 'top_state', item, count(*) AS n
    FROM (SELECT @upper(Estado) AS item FROM licitaciones WHERE @clean(CodigoExterno) IS NOT NULL)
    GROUP BY item ORDER BY n DESC, item NULLS LAST LIMIT 5
)
UNION ALL SELECT 'null_rut', unnest(['dim_sii_empresas', 'dim_oferentes']), 0
