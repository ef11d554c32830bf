WITH cells AS (
    SELECT *, CASE WHEN NOT regexp_matches(regexp_replace(raw, '(\d)[eE]', '\1', 'g'), '\pL') THEN @amount(raw) END AS x
    FROM @staged_cells
), fits AS (
    SELECT table_name, column_name, count(@clean(raw)) AS n_values,
        [count(@flag(raw)), count(@date(raw)), count(*) FILTER (x = floor(x)), count(x), n_values] AS n_fitting
    FROM cells GROUP BY table_name, column_name
), choices AS (
    SELECT *, list_transform(n_fitting, lambda n: n > 0 AND n >= n_values * 0.95::DOUBLE) AS suffices,
        coalesce(list_position(suffices, true), 5) AS best
    FROM fits
)
SELECT table_name, column_name, n_values, ['flag', 'date', 'integer', 'decimal', 'text'][best] AS suggested_type,
    n_values - n_fitting[best] AS n_misfits
FROM choices
