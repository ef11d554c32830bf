SELECT *, @amount(raw) AS amount, @legacy_amount(raw) AS amount_compat
FROM (
    SELECT raw, count(*) AS n_values FROM @staged_cells
    WHERE raw IS NOT NULL AND column_name IN (
        'MontoTotalOC', 'precioNeto', 'totalLineaNeto', 'cantidad', 'MontoEstimado', 'Valor_Total_Ofertado',
        'monto_contrato')
    GROUP BY raw
)
