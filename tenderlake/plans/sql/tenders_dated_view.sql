SELECT *, coalesce(FechaCreacion::VARCHAR, 'Sin Fecha (No Adjudicada)') AS fecha_creacion_gestionada
FROM (
    SELECT @clean(CodigoExterno) AS codigo_externo, @upper(Estado) AS estado, @date(FechaCreacion) AS FechaCreacion
    FROM licitaciones
)
WHERE codigo_externo IS NOT NULL
