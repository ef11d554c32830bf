WITH deliveries AS (
    SELECT tender, min(periodo) AS first_periodo, max(periodo) AS last_periodo, count(DISTINCT periodo) AS n_deliveries
    FROM (SELECT @clean(CodigoExterno) AS tender, periodo FROM licitaciones) GROUP BY tender
), headers AS (
    SELECT tender, max(@upper(Estado)) AS estado, max(@date(FechaAdjudicacion)) AS awarded_at,
        max(@amount(Monto_Estimado_Adjudicado)) AS awarded_amount
    FROM @current_tenders GROUP BY tender
)
SELECT * FROM deliveries JOIN headers USING (tender)
