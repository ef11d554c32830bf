SELECT @upper(razon_social) AS nombre_empresa, @clean(rut) AS rut, @plain_body(rut) AS rut_cuerpo,
    @clean(dv) AS rut_dv, @region(region) AS region,
    @upper(comuna) AS comuna, @upper(provincia) AS provincia, @upper(actividad_economica) AS actividad_economica,
    @upper(rubro_economico) AS rubro,
    @date(fecha_inicio_de_actividades_vige) AS fecha_inicio, @date(fecha_termino_de_giro) AS fecha_termino,
    @count(numero_de_trabajadores_dependie) AS n_trabajadores, @count(tramo_segun_ventas) AS tramo_ventas
FROM sii_empresas WHERE length(@clean(rut)) >= 3
