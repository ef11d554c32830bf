WITH tenders AS (
    SELECT max(@upper(Estado)) AS state, year(max(@date(FechaAdjudicacion)))::INT AS year,
        max(@upper(sector)) AS sector, max(@upper(Moneda_Adquisicion)) AS currency,
        max(@amount(MontoEstimado)) AS estimate, max(@amount(Monto_Estimado_Adjudicado)) AS award
    FROM @current_tenders GROUP BY tender
)
SELECT year, sector, currency, count(*) AS n_tenders, count(*) FILTER (award > estimate) AS n_over_budget,
    sum(estimate) AS estimated, sum(award) AS awarded, median(award / estimate) AS median_ratio
FROM tenders WHERE state = 'ADJUDICADA' AND estimate > 0 AND estimate <= 1e10 AND award > 0 AND award <= 1e10
GROUP BY year, sector, currency
