CASE WHEN p.distributor IS NULL OR p.distributor = 'OUT' THEN false
     WHEN regexp_full_match(p.distributor, 'HELIOR|MAJOR(0[1-9]|10)')
         THEN f.source_id IN (1, 2, 3, 5, 6, 8, 9, 10, 11, 13, 14, 16, 18, 19)
     WHEN p.distributor = 'PARVANE' THEN f.source_id IN (1, 3, 5, 6, 8, 9, 10, 13, 16, 18)
     ELSE f.source_id IN (3, 10, 13, 16, 18) END
