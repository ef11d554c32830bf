WITH sales AS (
    SELECT year, segment, supplier, sum(spend) AS spend FROM @spend_lines
    WHERE supplier IS NOT NULL AND segment IS NOT NULL GROUP BY year, segment, supplier
), names AS (
    SELECT supplier, first(name ORDER BY filed DESC NULLS LAST, name) AS name
    FROM (
        SELECT @plain_body(rut) AS supplier, @upper(razon_social) AS name, @count(anno_comercial) AS filed
        FROM sii_empresas
    )
    WHERE name IS NOT NULL GROUP BY supplier
)
SELECT year, segment, (row_number() OVER (PARTITION BY year, segment ORDER BY spend DESC, supplier))::INT AS rank,
    supplier, name, spend, spend / sum(spend) OVER (PARTITION BY year, segment) AS share
FROM sales LEFT JOIN names USING (supplier) WHERE spend > 0 QUALIFY rank <= 10
