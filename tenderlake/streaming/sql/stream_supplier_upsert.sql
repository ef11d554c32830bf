SELECT supplier, first(name ORDER BY periodo DESC, name) FILTER (name IS NOT NULL) AS name, min(created) AS first_order,
    max(created) AS last_order, coalesce(supplier IN (SELECT @plain_body(rut) FROM sii_empresas), false) AS in_registry
FROM (
    SELECT @body(RutSucursal) AS supplier, @upper(NombreProveedor) AS name, @date(FechaCreacion) AS created, periodo
    FROM ordenes_compra WHERE @clean(ID) IS NOT NULL
)
WHERE supplier IS NOT NULL GROUP BY supplier
