SELECT if(grouping(year) = 0, 'Y', '-') || if(grouping(region) = 0, 'R', '-') || if(grouping(segment) = 0, 'S', '-')
        AS level,
    year, region, segment, count(*) AS n_lines, sum(spend) AS spend, count(DISTINCT id_oc) AS n_orders,
    count(DISTINCT buyer) AS n_buyers, count(DISTINCT supplier) AS n_suppliers
FROM @spend_lines GROUP BY CUBE (year, region, segment) HAVING count(*) > 0
