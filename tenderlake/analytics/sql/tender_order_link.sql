WITH tenders AS (
    SELECT tender, true AS is_known, max(@upper(Estado)) AS estado,
        list_distinct(list(@body(RutProveedor)) FILTER (@amount(CantidadAdjudicada) > 0)) AS winners
    FROM @current_tenders GROUP BY tender
), lines AS (
    SELECT @clean(CodigoLicitacion) AS tender, id_oc, supplier, day, spend FROM @spend_lines WHERE tender IS NOT NULL
)
SELECT tender, coalesce(max(is_known), false) AS known, max(estado) AS estado,
    coalesce(max(len(winners)), 0) AS n_winners, count(DISTINCT id_oc) AS n_orders, coalesce(sum(spend), 0) AS spend,
    coalesce(sum(spend) FILTER (NOT list_contains(coalesce(winners, []), supplier)), 0) AS non_winner_spend,
    min(day) AS first_order
FROM tenders FULL JOIN lines USING (tender) GROUP BY tender
