WITH decided AS (
    SELECT *, count(*) OVER (PARTITION BY supplier) AS n FROM @bids WHERE is_decided
)
SELECT a.supplier AS supplier_a, b.supplier AS supplier_b, count(*) AS n_shared,
    count(*) FILTER (a.won AND NOT b.won) AS a_wins, count(*) FILTER (b.won AND NOT a.won) AS b_wins,
    n_shared / (max(a.n) + max(b.n) - n_shared) AS overlap
FROM decided AS a JOIN decided AS b ON a.tender = b.tender AND a.supplier < b.supplier
GROUP BY a.supplier, b.supplier HAVING count(*) >= 3
