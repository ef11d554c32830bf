WITH companies AS (
    SELECT supplier, max(@date(fecha_termino_de_giro))::DATE AS closed_on,
        max(@date(fecha_inicio_de_actividades_vige))::DATE AS started_on
    FROM (SELECT @plain_body(rut) AS supplier, * FROM sii_empresas) GROUP BY supplier
)
SELECT supplier, closed_on, count(DISTINCT id_oc) AS n_orders, count(DISTINCT buyer) AS n_buyers, sum(spend) AS spend,
    max(day) AS last_order
FROM @spend_lines JOIN companies USING (supplier)
WHERE day > closed_on AND NOT coalesce(started_on > closed_on, false) GROUP BY supplier, closed_on
