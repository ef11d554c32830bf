WITH suppliers AS (
    SELECT replace(split_part(rut_original, '-', 1), '.', '') AS rut_cuerpo_normalizado, * FROM @supplier_mentions
), companies AS (
    SELECT * FROM (
        SELECT @plain_body(rut) AS body, @upper(razon_social) AS name, @region(region) AS region,
            @upper(actividad_economica) AS actividad_economica
        FROM sii_empresas WHERE length(@clean(rut)) >= 3
    )
    QUALIFY row_number() OVER (
        PARTITION BY body ORDER BY name NULLS LAST, region NULLS LAST, actividad_economica NULLS LAST) = 1
)
SELECT rut_cuerpo_normalizado, rut_original, coalesce(suppliers.name, companies.name) AS razon_social, fuente,
    coalesce(region, 'No Disponible') AS region, actividad_economica
FROM suppliers LEFT JOIN companies ON body = @plain_body(rut_cuerpo_normalizado)
