-- The complete and the packed bidder extracts as one table.
SELECT * FROM oferentes UNION ALL BY NAME SELECT * EXCLUDE (n_fields) FROM @unpacked_bidders
