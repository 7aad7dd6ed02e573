SELECT * FROM quotes WHERE arrived_at <= timestamp + INTERVAL 24 HOUR
