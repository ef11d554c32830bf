SELECT
    @clean(CodigoExterno) AS codigo_externo, @clean(Codigo) AS codigo, @clean(Link) AS link,
    @clean(Nombre) AS nombre, @clean(Descripcion) AS descripcion,
    @upper(Estado) AS estado, @upper(CodigoEstado) AS codigo_estado, @upper(Tipo) AS tipo,
    @upper(TipoConvocatoria) AS tipo_convocatoria, @upper(NombreOrganismo) AS organismo,
    @upper(NombreUnidad) AS unidad, @upper(DireccionUnidad) AS direccion, @upper(ComunaUnidad) AS comuna,
    @region(RegionUnidad) AS region, @upper(sector) AS sector,
    @date(FechaCreacion) AS FechaCreacion, @date(FechaCierre) AS FechaCierre,
    @date(FechaPublicacion) AS FechaPublicacion, @date(FechaAdjudicacion) AS FechaAdjudicacion,
    @date(FechaEstimadaAdjudicacion) AS FechaEstimadaAdjudicacion,
    @date(FechaActoAperturaTecnica) AS FechaActoAperturaTecnica,
    @date(FechaActoAperturaEconomica) AS FechaActoAperturaEconomica,
    @amount(MontoEstimado) AS MontoEstimado, @amount(Monto_Estimado_Adjudicado) AS monto_adjudicado,
    @amount(Valor_Total_Ofertado) AS monto_ofertado, @amount(MontoUnitarioOferta) AS monto_unitario,
    @amount(Cantidad) AS cantidad, @amount(CantidadAdjudicada) AS cantidad_adjudicada,
    @body(RutUnidad) AS RutUnidad_cuerpo, @digit(RutUnidad) AS RutUnidad_dv,
    @body(RutProveedor) AS RutProveedor_cuerpo, @digit(RutProveedor) AS RutProveedor_dv,
    @clean(NombreProveedor) AS nombre_proveedor, @clean(RutProveedor) AS rut_proveedor,
    @clean(Moneda_Adquisicion) AS moneda, @clean(Modalidad) AS modalidad,
    @clean(FuenteFinanciamiento) AS fuente_financiamiento
FROM licitaciones WHERE @clean(CodigoExterno) IS NOT NULL
