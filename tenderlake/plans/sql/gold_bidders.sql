SELECT @clean(id_licitacion) AS id_licitacion, @upper(rut_raw) AS rut_oferente, @body(rut_raw) AS rut_cuerpo,
    @digit(rut_raw) AS rut_dv, @upper(razon_social) AS razon_social, @region(region_empresa) AS region,
    @upper(comuna_empresa) AS comuna, @clean(adjudicado) AS adjudicado, @amount(monto_contrato) AS monto_contrato,
    @clean(monto_estimado) AS monto_estimado, @clean(n_competidores) AS n_competidores,
    @date(fecha_publicacion) AS fecha_publicacion, @date(fecha_adjudicacion) AS fecha_adjudicacion,
    @date(fecha_extraccion) AS fecha_extraccion,
    @upper(status_adjudicacion) AS status_adjudicacion, @upper(nombre_organismo) AS nombre_organismo,
    @upper(region_organismo) AS region_organismo, @upper(rubro_licitacion) AS rubro
FROM @all_bidders WHERE length(@upper(rut_raw)) >= 3
