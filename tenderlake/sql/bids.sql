-- One row per tender and supplier of the bidder extracts.
SELECT *, bool_or(won) OVER (PARTITION BY tender) AS is_decided
FROM (
    SELECT tender, supplier, coalesce(bool_or(@flag(adjudicado)), false) AS won, max(@amount(monto_contrato)) AS value
    FROM (SELECT @clean(id_licitacion) AS tender, @body(rut_raw) AS supplier, * FROM oferentes)
    WHERE tender IS NOT NULL AND supplier IS NOT NULL
    GROUP BY tender, supplier
)
