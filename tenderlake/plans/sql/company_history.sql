WITH filings AS (
    SELECT *, (nombre_empresa, region, tramo_ventas) AS attributes FROM (
        SELECT @plain_body(rut) AS rut_cuerpo, @count(anno_comercial) AS valid_from,
            @upper(razon_social) AS nombre_empresa, @region(region) AS region,
            @count(tramo_segun_ventas) AS tramo_ventas
        FROM sii_empresas
    )
    WHERE rut_cuerpo IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rut_cuerpo, valid_from
        ORDER BY nombre_empresa NULLS LAST, region NULLS LAST, tramo_ventas NULLS LAST) = 1
), changes AS (
    SELECT * FROM filings
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY rut_cuerpo ORDER BY valid_from)
)
SELECT rut_cuerpo, valid_from, lead(valid_from) OVER (PARTITION BY rut_cuerpo ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current, nombre_empresa, region, tramo_ventas
FROM changes
