WITH tenders AS (
    SELECT year(max(@date(FechaPublicacion)))::INT AS year, max(@upper(sector)) AS sector,
        max(@flag(CriteriosAmbientales)) AS environmental, max(@flag(CriteriosSociales)) AS social
    FROM @current_tenders GROUP BY tender
)
SELECT year, sector, count(*) AS n_tenders, count(environmental) AS n_environmental_known,
    avg(environmental::INT) AS environmental_share, count(social) AS n_social_known, avg(social::INT) AS social_share
FROM tenders GROUP BY year, sector
