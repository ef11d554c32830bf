SELECT * REPLACE (
    @clean(rut) AS rut, @clean(dv) AS dv, @clean(anno_comercial) AS anno_comercial,
    @clean(razon_social) AS razon_social, @clean(region) AS region, @clean(provincia) AS provincia,
    @clean(comuna) AS comuna, @clean(rubro_economico) AS rubro_economico,
    @clean(actividad_economica) AS actividad_economica, @clean(tramo_segun_ventas) AS tramo_segun_ventas,
    @clean(numero_de_trabajadores_dependie) AS numero_de_trabajadores_dependie,
    @date(fecha_inicio_de_actividades_vige) AS fecha_inicio_de_actividades_vige,
    @date(fecha_termino_de_giro) AS fecha_termino_de_giro,
    @date(fecha_primera_inscripcion_de_ac) AS fecha_primera_inscripcion_de_ac),
    @plain_body(rut) AS rut_cuerpo, @clean(dv) AS rut_dv,
    @count(tramo_segun_ventas) AS tramo_ventas, @count(numero_de_trabajadores_dependie) AS n_trabajadores
FROM sii_empresas
