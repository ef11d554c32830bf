SELECT * REPLACE (
    @clean(CodigoExterno) AS CodigoExterno, @clean(Codigo) AS Codigo, @clean(Link) AS Link,
    @clean(Nombre) AS Nombre, @clean(Descripcion) AS Descripcion, @clean(Estado) AS Estado,
    @clean(CodigoEstado) AS CodigoEstado, @clean(Tipo) AS Tipo, @clean(TipoConvocatoria) AS TipoConvocatoria,
    @clean(Modalidad) AS Modalidad, @clean(FuenteFinanciamiento) AS FuenteFinanciamiento,
    @clean(CriteriosAmbientales) AS CriteriosAmbientales, @clean(CriteriosSociales) AS CriteriosSociales,
    @clean(RutUnidad) AS RutUnidad, @clean(NombreOrganismo) AS NombreOrganismo,
    @clean(NombreUnidad) AS NombreUnidad, @clean(DireccionUnidad) AS DireccionUnidad,
    @clean(ComunaUnidad) AS ComunaUnidad, @clean(RegionUnidad) AS RegionUnidad, @clean(sector) AS sector,
    @clean(Moneda_Adquisicion) AS Moneda_Adquisicion, @clean(CodigoItem) AS CodigoItem,
    @clean(CodigoProductoONU) AS CodigoProductoONU, @clean(RutProveedor) AS RutProveedor,
    @clean(NombreProveedor) AS NombreProveedor,
    @date(FechaCreacion) AS FechaCreacion, @date(FechaPublicacion) AS FechaPublicacion,
    @date(FechaCierre) AS FechaCierre, @date(FechaActoAperturaTecnica) AS FechaActoAperturaTecnica,
    @date(FechaActoAperturaEconomica) AS FechaActoAperturaEconomica,
    @date(FechaEstimadaAdjudicacion) AS FechaEstimadaAdjudicacion, @date(FechaAdjudicacion) AS FechaAdjudicacion,
    @amount(MontoEstimado) AS MontoEstimado, @amount(Monto_Estimado_Adjudicado) AS Monto_Estimado_Adjudicado,
    @amount(Cantidad) AS Cantidad, @amount(MontoUnitarioOferta) AS MontoUnitarioOferta,
    @amount(Valor_Total_Ofertado) AS Valor_Total_Ofertado, @amount(CantidadAdjudicada) AS CantidadAdjudicada),
    @body(RutUnidad) AS RutUnidad_cuerpo, @digit(RutUnidad) AS RutUnidad_dv,
    @body(RutProveedor) AS RutProveedor_cuerpo, @digit(RutProveedor) AS RutProveedor_dv
FROM licitaciones
