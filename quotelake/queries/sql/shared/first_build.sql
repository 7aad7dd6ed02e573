SELECT * FROM quotes WHERE arrived_at < TIMESTAMP '2026-03-16'
