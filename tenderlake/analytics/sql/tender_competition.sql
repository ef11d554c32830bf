WITH tenders AS (
    SELECT max(@upper(Estado)) AS state, year(max(@date(FechaPublicacion)))::INT AS year,
        max(@region(RegionUnidad)) AS region, count(DISTINCT @body(RutProveedor)) AS n
    FROM @current_tenders GROUP BY tender
)
SELECT year, region, count(*) AS n_tenders, count(*) FILTER (n = 0) AS n_no_bidder,
    count(*) FILTER (n = 1) AS n_single_bidder, avg(n) AS mean_bidders, max(n) AS max_bidders
FROM tenders WHERE state IS DISTINCT FROM 'PUBLICADA' GROUP BY year, region
