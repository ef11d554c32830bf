WITH RECURSIVE aliases AS (
    SELECT DISTINCT @body(rut) AS supplier, @upper(written) AS name
    FROM (
        SELECT RutSucursal AS rut, NombreProveedor AS written FROM ordenes_compra
        UNION SELECT RutProveedor, NombreProveedor FROM licitaciones
        UNION SELECT rut_raw, razon_social FROM oferentes
    )
    WHERE @valid(rut) AND @body(rut) >= 10000
), links AS (
    SELECT DISTINCT a.supplier AS here, b.supplier AS there FROM aliases AS a JOIN aliases AS b USING (name)
), reached(supplier, other) AS (
    SELECT supplier, supplier FROM aliases UNION SELECT supplier, there FROM reached JOIN links ON other = here
)
SELECT supplier, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reached GROUP BY supplier
