-- Every text cell of the four staged tables.
SELECT 'ordenes_compra' AS table_name, column_name, raw, periodo
FROM ordenes_compra UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (periodo))))
UNION ALL SELECT 'licitaciones', column_name, raw, periodo
FROM licitaciones UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (periodo))))
UNION ALL SELECT 'oferentes', column_name, raw, NULL
FROM oferentes UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'sii_empresas', column_name, raw, NULL
FROM sii_empresas UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
