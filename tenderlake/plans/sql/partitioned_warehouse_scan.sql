SELECT tabla, year(created)::INT AS year, month(created)::INT AS month, count(*) AS n_rows,
    count(DISTINCT document) AS n_documents, sum(amount) AS total
FROM (
    SELECT 'ordenes_compra' AS tabla, @clean(ID) AS document, @date(FechaCreacion) AS created,
        @amount(totalLineaNeto) AS amount
    FROM ordenes_compra
    UNION ALL
    SELECT 'licitaciones', @clean(CodigoExterno), @date(FechaCreacion), @amount(Valor_Total_Ofertado) FROM licitaciones
)
WHERE document IS NOT NULL GROUP BY ALL
