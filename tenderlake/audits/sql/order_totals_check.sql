SELECT *, round(abs(net - lines_total), 3) <= 1 AS net_ok, round(abs(tax - expected_tax), 3) <= 1 AS tax_ok
FROM (
    SELECT id_oc, count(*) AS n_lines, sum(@amount(totalLineaNeto)) AS lines_total, max(@amount(TotalNetoOC)) AS net,
        max(@amount(Impuestos)) AS tax,
        (net - coalesce(max(@amount(Descuentos)), 0) + coalesce(max(@amount(Cargos)), 0))
            * max(@amount(PorcentajeIva)) / 100 AS expected_tax
    FROM @current_orders GROUP BY id_oc
)
