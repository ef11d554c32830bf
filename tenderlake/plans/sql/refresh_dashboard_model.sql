WITH lines AS (FROM @spend_lines), members AS (
    SELECT 'buyer' AS dimension, buyer::VARCHAR AS member, @upper(UnidadCompra) AS name, region AS parent, day, spend
    FROM lines
    UNION ALL SELECT 'supplier', supplier, @upper(NombreProveedor), @region(RegionProveedor), day, spend FROM lines
    UNION ALL SELECT 'product', product, NULL, segment, day, spend FROM lines
)
SELECT dimension, coalesce(member, 'unknown') AS member, coalesce(members.member::BIGINT, -1) AS member_key,
    first(name ORDER BY day DESC, name) FILTER (name IS NOT NULL AND members.member IS NOT NULL) AS name,
    first(parent ORDER BY day DESC, parent) FILTER (parent IS NOT NULL AND members.member IS NOT NULL) AS parent,
    count(*) AS n_lines, sum(spend) AS spend
FROM members GROUP BY dimension, members.member
