SELECT *, @count(raw) AS value, @legacy_count(raw) AS value_compat
FROM (
    SELECT column_name, raw, count(*) AS n_rows
    FROM sii_empresas UNPIVOT (raw FOR column_name IN (tramo_segun_ventas, numero_de_trabajadores_dependie))
    GROUP BY ALL
)
