-- The distinct rows of each tender's latest delivery.
SELECT DISTINCT * FROM (SELECT @clean(CodigoExterno) AS tender, * FROM licitaciones)
WHERE tender IS NOT NULL
QUALIFY periodo = max(periodo) OVER (PARTITION BY tender)
