-- The distinct tax numbers and names of suppliers in both facts.
SELECT DISTINCT @clean(RutProveedor) AS rut_original, @clean(NombreProveedor) AS name, 'licitaciones' AS fuente
FROM licitaciones WHERE @clean(CodigoExterno) IS NOT NULL AND @clean(RutProveedor) IS NOT NULL
UNION ALL
SELECT DISTINCT @body(RutSucursal) || '-' || @digit(RutSucursal), @clean(NombreProveedor), 'ordenes'
FROM ordenes_compra WHERE @clean(ID) IS NOT NULL AND @body(RutSucursal) IS NOT NULL
