WITH tenders AS (
    SELECT max(@upper(Estado)) AS state, max(@body(RutUnidad)) AS buyer, max(@date(FechaCierre))::DATE AS closed,
        max(@date(FechaAdjudicacion))::DATE AS awarded, max(@date(FechaEstimadaAdjudicacion))::DATE AS due
    FROM @current_tenders GROUP BY tender
), durations AS (
    SELECT *, len(list_filter(generate_series(closed + 1, awarded, INTERVAL 1 DAY), lambda d: isodow(d) <= 5))::INT AS n
    FROM tenders
    WHERE state = 'ADJUDICADA' AND buyer IS NOT NULL AND closed <= awarded
        AND year(closed) >= 2022 AND year(awarded) <= 2026
)
SELECT buyer, count(*) AS n_tenders, avg(n) AS mean_days, median(n) AS median_days, max(n) AS max_days,
    count(*) FILTER (awarded > due) AS n_overdue
FROM durations GROUP BY buyer
