SELECT * REPLACE (
    @clean(id_licitacion) AS id_licitacion, @clean(rut_raw) AS rut_raw, @clean(razon_social) AS razon_social,
    @clean(region_empresa) AS region_empresa, @clean(comuna_empresa) AS comuna_empresa,
    @clean(adjudicado) AS adjudicado, @clean(monto_estimado) AS monto_estimado,
    @clean(n_competidores) AS n_competidores, @clean(status_adjudicacion) AS status_adjudicacion,
    @clean(nombre_organismo) AS nombre_organismo, @clean(region_organismo) AS region_organismo,
    @clean(rubro_licitacion) AS rubro_licitacion,
    @date(fecha_publicacion) AS fecha_publicacion, @date(fecha_adjudicacion) AS fecha_adjudicacion,
    @date(fecha_extraccion) AS fecha_extraccion,
    @amount(monto_contrato) AS monto_contrato),
    @body(rut_raw) AS rut_cuerpo, @digit(rut_raw) AS rut_dv
FROM @all_bidders
