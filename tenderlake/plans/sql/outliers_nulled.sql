SELECT *, coalesce(amount > 1e10, false) AS is_outlier, CASE WHEN amount <= 1e10 THEN amount END AS amount_clean
FROM (
    SELECT 'licitaciones' AS table_name, @clean(CodigoExterno) AS document, @clean(CodigoItem) AS item,
        @amount(MontoEstimado) AS amount
    FROM licitaciones
    UNION ALL SELECT 'ordenes_compra', @clean(ID), @clean(IDItem), @amount(MontoTotalOC) FROM ordenes_compra
)
WHERE document IS NOT NULL
