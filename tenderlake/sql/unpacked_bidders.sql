-- The packed bidder table with its sixteen columns restored.
SELECT f[1] AS id_licitacion, f[2] AS rut_raw, f[3] AS razon_social, f[4] AS region_empresa, f[5] AS comuna_empresa,
    f[6] AS adjudicado, f[7] AS monto_contrato, f[8] AS monto_estimado, f[9] AS n_competidores,
    f[10] AS fecha_publicacion, f[11] AS fecha_adjudicacion, f[12] AS fecha_extraccion, f[13] AS status_adjudicacion,
    f[14] AS nombre_organismo, f[15] AS region_organismo, f[16] AS rubro_licitacion,
    coalesce(len(f), 0)::INT AS n_fields
FROM (
    SELECT list_transform(
        regexp_extract_all(',' || nullif(registro, ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda v: nullif(CASE WHEN v[1] = '"' THEN replace(v[2:-2], '""', '"') ELSE v END, '')) AS f
    FROM oferentes_perdedores
)
