WITH typed AS (
    SELECT *, @clean(raw) AS value, CASE
        WHEN column_name LIKE 'Fecha%' THEN 'date'
        WHEN column_name LIKE 'Rut%' THEN 'rut'
        WHEN column_name LIKE 'Monto%' OR column_name IN ('TotalNetoOC', 'precioNeto', 'totalLineaNeto', 'cantidad',
            'Valor_Total_Ofertado', 'Cantidad', 'CantidadAdjudicada') THEN 'amount' END AS kind
    FROM @staged_cells WHERE kind IS NOT NULL
)
SELECT table_name, column_name, value, kind, count(*) AS n_rows, min(periodo) AS first_periodo,
    max(periodo) AS last_periodo
FROM typed
WHERE value IS NOT NULL
    AND CASE kind WHEN 'date' THEN @date(raw) IS NULL WHEN 'rut' THEN @body(raw) IS NULL ELSE @amount(raw) IS NULL END
GROUP BY ALL
