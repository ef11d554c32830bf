SELECT DISTINCT @clean(id_licitacion) AS tender, @body(rut_raw) AS supplier, @flag(adjudicado) AS won
FROM @all_bidders WHERE tender IS NOT NULL AND supplier IS NOT NULL
