SELECT periodo, count(*) AS n_rows, count(*) FILTER (@clean(ID) IS NULL) AS n_orphans,
    count(*) FILTER (@date(FechaCreacion) IS NULL) AS n_undated,
    count(*) FILTER (date_trunc('month', @date(FechaCreacion)) < date_trunc('month', periodo)) AS n_late,
    count(*) FILTER (NOT @valid(RutSucursal)) AS n_bad_supplier,
    count(*) FILTER (@amount(MontoTotalOC) > 1e10) AS n_outliers
FROM ordenes_compra GROUP BY periodo
