SELECT * REPLACE (
    @clean(ID) AS ID, @clean(Codigo) AS Codigo, @clean(Link) AS Link, @clean(Nombre) AS Nombre,
    @clean(Estado) AS Estado, @clean(codigoEstado) AS codigoEstado, @clean(EstadoProveedor) AS EstadoProveedor,
    @clean(Tipo) AS Tipo, @clean(EsTratoDirecto) AS EsTratoDirecto, @clean(EsCompraAgil) AS EsCompraAgil,
    @clean(CodigoLicitacion) AS CodigoLicitacion, @clean(Descuentos) AS Descuentos, @clean(Cargos) AS Cargos,
    @clean(PorcentajeIva) AS PorcentajeIva, @clean(Impuestos) AS Impuestos,
    @clean(RutUnidadCompra) AS RutUnidadCompra, @clean(UnidadCompra) AS UnidadCompra,
    @clean(OrganismoPublico) AS OrganismoPublico, @clean(RegionUnidadCompra) AS RegionUnidadCompra,
    @clean(CiudadUnidadCompra) AS CiudadUnidadCompra, @clean(PaisUnidadCompra) AS PaisUnidadCompra,
    @clean(RutSucursal) AS RutSucursal, @clean(NombreProveedor) AS NombreProveedor,
    @clean(RegionProveedor) AS RegionProveedor, @clean(IDItem) AS IDItem,
    @clean(codigoProductoONU) AS codigoProductoONU, @clean(UnidadMedida) AS UnidadMedida,
    @date(FechaCreacion) AS FechaCreacion, @date(FechaEnvio) AS FechaEnvio,
    @date(FechaAceptacion) AS FechaAceptacion, @date(FechaCancelacion) AS FechaCancelacion,
    @amount(MontoTotalOC) AS MontoTotalOC, @amount(MontoTotalOC_PesosChilenos) AS MontoTotalOC_PesosChilenos,
    @amount(TotalNetoOC) AS TotalNetoOC, @amount(cantidad) AS cantidad, @amount(precioNeto) AS precioNeto,
    @amount(totalLineaNeto) AS totalLineaNeto),
    @body(RutUnidadCompra) AS RutUnidadCompra_cuerpo, @digit(RutUnidadCompra) AS RutUnidadCompra_dv,
    @body(RutSucursal) AS RutSucursal_cuerpo, @digit(RutSucursal) AS RutSucursal_dv
FROM ordenes_compra
