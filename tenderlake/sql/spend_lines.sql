-- The current order lines that count as spend.
SELECT *, year(day)::INT AS year, date_trunc('month', day)::DATE AS month, product[:2] AS segment
FROM (
    SELECT *, @amount(totalLineaNeto) AS spend, @date(FechaCreacion)::DATE AS day, @body(RutUnidadCompra) AS buyer,
        @body(RutSucursal) AS supplier, @region(RegionUnidadCompra) AS region, @product(codigoProductoONU) AS product,
        @upper(UnidadMedida) AS unit, @amount(precioNeto) AS price
    FROM @current_orders
)
WHERE spend <= 1e10 AND year(day) BETWEEN 2022 AND 2026
    AND @upper(Estado) IS DISTINCT FROM 'CANCELADA' AND coalesce(@amount(MontoTotalOC), 0) <= 1e10
