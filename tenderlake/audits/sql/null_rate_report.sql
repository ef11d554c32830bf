WITH nulls AS (
    SELECT 'SII' AS fuente, count(*) AS n_rows, count(@plain_body(rut)) AS rut_cuerpo, count(@clean(dv)) AS rut_dv,
        count(@date(fecha_inicio_de_actividades_vige)) AS fecha_inicio_de_actividades_vige,
        count(@date(fecha_termino_de_giro)) AS fecha_termino_de_giro
    FROM sii_empresas
    UNION ALL BY NAME
    SELECT 'Oferentes' AS fuente, count(*) AS n_rows, count(@date(fecha_publicacion)) AS fecha_publicacion,
        count(@date(fecha_adjudicacion)) AS fecha_adjudicacion, count(@date(fecha_extraccion)) AS fecha_extraccion,
        count(@amount(monto_contrato)) AS monto_contrato, count(@body(rut_raw)) AS rut_cuerpo,
        count(@digit(rut_raw)) AS rut_dv
    FROM @all_bidders
    UNION ALL BY NAME
    SELECT 'Órdenes' AS fuente, count(*) AS n_rows, count(@date(FechaCreacion)) AS FechaCreacion,
        count(@amount(MontoTotalOC)) AS MontoTotalOC, count(@amount(TotalNetoOC)) AS TotalNetoOC,
        count(@amount(precioNeto)) AS precioNeto, count(@amount(totalLineaNeto)) AS totalLineaNeto
    FROM ordenes_compra
    UNION ALL BY NAME
    SELECT 'Licitaciones' AS fuente, count(*) AS n_rows, count(@date(FechaCreacion)) AS FechaCreacion,
        count(@date(FechaCierre)) AS FechaCierre, count(@date(FechaPublicacion)) AS FechaPublicacion,
        count(@date(FechaAdjudicacion)) AS FechaAdjudicacion, count(@amount(MontoEstimado)) AS MontoEstimado,
        count(@amount(Cantidad)) AS Cantidad
    FROM licitaciones
), shares AS (
    SELECT fuente, columna, n_rows, n_rows - n_values AS n_nulos, n_nulos * 10000 // nullif(n_rows, 0) AS hundredths,
        2 * (n_nulos * 10000 % nullif(n_rows, 0)) AS twice_rest
    FROM nulls UNPIVOT (n_values FOR columna IN (COLUMNS(* EXCLUDE (fuente, n_rows))))
)
SELECT fuente, columna, 'String' AS tipo_original,
    CASE WHEN columna = 'rut_cuerpo' THEN 'Int64' WHEN columna = 'rut_dv' THEN 'String'
        WHEN columna ILIKE 'fecha%' THEN 'Datetime' ELSE 'Float64' END AS tipo_final,
    n_nulos, coalesce(hundredths + (twice_rest + hundredths % 2 > n_rows)::INT, 0) / 100 AS pct_nulos
FROM shares
