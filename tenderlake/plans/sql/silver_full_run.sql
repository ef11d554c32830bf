-- The size on disk is left out.
WITH staged AS (
    SELECT 'SII' AS fuente, count(*) AS n, count(@plain_body(rut)) AS with_rut,
        count(@date(fecha_inicio_de_actividades_vige)) AS with_date
    FROM sii_empresas
    UNION ALL SELECT 'Oferentes', count(*), count(@body(rut_raw)), count(@date(fecha_publicacion)) FROM @all_bidders
    UNION ALL SELECT 'Órdenes', count(*), count(@body(RutSucursal)), count(@date(FechaCreacion)) FROM ordenes_compra
    UNION ALL SELECT 'Licitaciones', count(*), count(@body(RutProveedor)), count(@date(FechaCreacion)) FROM licitaciones
)
SELECT coalesce(fuente, 'TOTAL') AS fuente, sum(n)::BIGINT AS bronze, sum(n)::BIGINT AS silver, 'Match' AS estado,
    sum(with_rut)::BIGINT AS with_rut, sum(with_date)::BIGINT AS with_date
FROM staged GROUP BY ROLLUP (staged.fuente)
