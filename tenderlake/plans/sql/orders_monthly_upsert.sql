SELECT id_oc, @clean(IDItem) AS id_item, periodo, @upper(Estado) AS estado, @date(FechaCreacion) AS created,
    @body(RutSucursal) AS supplier, @amount(totalLineaNeto) AS line_total
FROM @current_orders
