SELECT
    @clean(ID) AS ID, @clean(IDItem) AS IDItem, @clean(Estado) AS Estado, @clean(NombreProveedor) AS NombreProveedor,
    @date(FechaCreacion) AS FechaCreacion, @date(FechaAceptacion) AS FechaAceptacion,
    @amount(MontoTotalOC) AS MontoTotalOC, @amount(cantidad) AS cantidad, @amount(totalLineaNeto) AS totalLineaNeto,
    @body(RutSucursal) AS RutSucursal_cuerpo, @digit(RutSucursal) AS RutSucursal_dv, periodo
FROM ordenes_compra
