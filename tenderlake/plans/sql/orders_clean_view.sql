SELECT *, monto_total AS monto_total_limpio
FROM (
    SELECT @clean(ID) AS id_oc, @clean(IDItem) AS IDItem, @upper(Estado) AS estado,
        @date(FechaCreacion) AS FechaCreacion, @amount(totalLineaNeto) AS monto_linea,
        @amount(MontoTotalOC) AS monto_total
    FROM ordenes_compra
)
WHERE id_oc IS NOT NULL AND coalesce(monto_total, 0) <= 1e10
