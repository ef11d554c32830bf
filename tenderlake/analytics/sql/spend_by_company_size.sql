WITH filings AS (
    SELECT company, filed, max(band) AS sales_band
    FROM (
        SELECT @plain_body(rut) AS company, @count(anno_comercial) AS filed, @count(tramo_segun_ventas) AS band
        FROM sii_empresas
    )
    WHERE company IS NOT NULL AND filed IS NOT NULL AND band IS NOT NULL GROUP BY company, filed
), bands AS (
    SELECT year, sales_band, count(*) AS n_lines, count(DISTINCT supplier) AS n_suppliers, sum(spend) AS spend
    FROM @spend_lines ASOF LEFT JOIN filings ON supplier = company AND year >= filed
    GROUP BY year, sales_band
)
SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY year), 0) AS share FROM bands
