WITH replies AS (
    SELECT *, CASE WHEN estado_http = 200 AND json_valid(cuerpo) THEN cuerpo END AS body FROM respuestas_api
), pages AS (
    SELECT canal, dataset, periodo, ronda, pagina, count(*) AS n_requests,
        arg_min(try_cast(body ->> 'paginas' AS INT), intento) FILTER (
            json_type(body, '$.paginas') = 'UBIGINT' AND (body ->> 'paginas') <> '0'
            AND json_type(body, '$.registros') = 'ARRAY') AS told
    FROM replies GROUP BY ALL
), announced AS (
    SELECT *, max(told) FILTER (pagina = 1) OVER (PARTITION BY canal, dataset, periodo, ronda) AS n_pages FROM pages
)
SELECT canal, dataset, periodo, ronda, sum(n_requests)::BIGINT AS n_requests, n_pages,
    count(told) FILTER (pagina <= n_pages) AS n_good_pages, n_good_pages IS NOT DISTINCT FROM n_pages AS is_complete
FROM announced GROUP BY canal, dataset, periodo, ronda, n_pages
