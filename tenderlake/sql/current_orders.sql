-- The distinct rows of each order's latest delivery.
SELECT DISTINCT * FROM (SELECT @clean(ID) AS id_oc, * FROM ordenes_compra)
WHERE id_oc IS NOT NULL
QUALIFY periodo = max(periodo) OVER (PARTITION BY id_oc)
