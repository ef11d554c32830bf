WITH cards AS (
    SELECT supplier, count(*) AS n_bids, count(*) FILTER (is_decided) AS n_decided, count(*) FILTER (won) AS n_won,
        n_won / nullif(n_decided, 0) AS win_rate, sum(chance) FILTER (is_decided) AS expected_wins,
        n_won / expected_wins AS score, coalesce(sum(value) FILTER (won), 0) AS contract_total
    FROM (SELECT *, avg(won::INT) OVER (PARTITION BY tender) AS chance FROM @bids) GROUP BY supplier
)
SELECT cards.*, coalesce(spend, 0) AS order_spend
FROM cards LEFT JOIN (SELECT supplier, sum(spend) AS spend FROM @spend_lines GROUP BY supplier) USING (supplier)
