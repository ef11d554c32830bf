SELECT
    @clean(ID) AS id_oc, @clean(Codigo) AS codigo, @clean(Link) AS link, @clean(Nombre) AS nombre,
    @upper(Estado) AS estado, @upper(Tipo) AS tipo, @upper(codigoEstado) AS codigo_estado,
    @upper(EstadoProveedor) AS estado_proveedor,
    @date(FechaCreacion) AS FechaCreacion, @date(FechaEnvio) AS FechaEnvio,
    @date(FechaAceptacion) AS FechaAceptacion, @date(FechaCancelacion) AS FechaCancelacion,
    @amount(MontoTotalOC) AS monto_total, @amount(TotalNetoOC) AS monto_neto,
    @upper(UnidadCompra) AS nombre_unidad, @region(RegionUnidadCompra) AS region,
    @upper(CiudadUnidadCompra) AS ciudad, @upper(PaisUnidadCompra) AS pais,
    @clean(NombreProveedor) AS nombre_proveedor, @upper(RegionProveedor) AS region_proveedor,
    @body(RutUnidadCompra) AS RutUnidadCompra_cuerpo, @digit(RutUnidadCompra) AS RutUnidadCompra_dv,
    @body(RutSucursal) AS RutSucursal_cuerpo, @digit(RutSucursal) AS RutSucursal_dv,
    @clean(IDItem) AS IDItem, @clean(codigoProductoONU) AS codigoProductoONU,
    @amount(cantidad) AS cantidad, @clean(UnidadMedida) AS unidad_medida,
    @amount(precioNeto) AS precio_neto, @amount(totalLineaNeto) AS monto_linea
FROM ordenes_compra WHERE @clean(ID) IS NOT NULL
