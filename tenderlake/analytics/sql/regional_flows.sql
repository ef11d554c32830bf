SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY year, buyer_region), 0) AS share
FROM (
    SELECT year, region AS buyer_region, supplier_region, coalesce(region = supplier_region, false) AS is_local,
        count(DISTINCT supplier) AS n_suppliers, sum(spend) AS spend
    FROM (SELECT *, @region(RegionProveedor) AS supplier_region FROM @spend_lines)
    GROUP BY year, region, supplier_region
)
