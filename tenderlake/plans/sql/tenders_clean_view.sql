SELECT *, MontoEstimado AS monto_estimado_limpio
FROM (
    SELECT @clean(CodigoExterno) AS codigo_externo, @upper(Estado) AS estado, @clean(RutProveedor) AS rut_proveedor,
        @date(FechaCreacion) AS FechaCreacion, @amount(Valor_Total_Ofertado) AS monto_ofertado,
        @amount(MontoEstimado) AS MontoEstimado
    FROM licitaciones
)
WHERE codigo_externo IS NOT NULL AND coalesce(MontoEstimado, 0) <= 1e10
