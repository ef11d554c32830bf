SELECT table_name, column_name, count(*) FILTER (kind = 1) AS n_null, count(*) FILTER (kind = 2) AS n_exact_token,
    count(*) FILTER (kind = 3) AS n_other_token, count(*) FILTER (kind = 4) AS n_trimmed,
    count(*) FILTER (kind = 5) AS n_unchanged
FROM (
    SELECT *, CASE WHEN raw IS NULL THEN 1 WHEN raw IN ('NA', 'N/A', 'null', '') THEN 2 WHEN @clean(raw) IS NULL THEN 3
        WHEN @clean(raw) <> raw THEN 4 ELSE 5 END AS kind
    FROM @staged_cells
)
GROUP BY ALL
