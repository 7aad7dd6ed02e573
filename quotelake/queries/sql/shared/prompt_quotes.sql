SELECT * FROM quotes WHERE arrived_at <= timestamp + INTERVAL 1 HOUR
