WITH orders AS (
    SELECT day AS fecha, count(DISTINCT id_oc) AS n_orders, sum(spend) AS spend FROM @spend_lines GROUP BY day
), tenders AS (
    SELECT fecha, count(*) AS n_tenders
    FROM (SELECT max(@date(FechaPublicacion))::DATE AS fecha FROM @current_tenders GROUP BY tender) GROUP BY fecha
), days AS (
    SELECT DATE '2022-01-01' + n::INT AS fecha FROM range(1826) AS numbers(n)
)
SELECT fecha, year(fecha)::INT AS anno, month(fecha)::INT AS mes, day(fecha)::INT AS dia,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre',
        'Diciembre'][month(fecha)] AS nombre_mes,
    'Q' || quarter(fecha) AS trimestre,
    ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(fecha)] AS dia_semana,
    (isodow(fecha) <= 5)::INT AS es_dia_laboral, coalesce(n_orders, 0) AS n_orders, coalesce(spend, 0) AS spend,
    coalesce(n_tenders, 0) AS n_tenders
FROM days LEFT JOIN orders USING (fecha) LEFT JOIN tenders USING (fecha)
