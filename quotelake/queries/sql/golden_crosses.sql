SELECT ticker, timestamp, close, ma_7, ma_30, if(ma_7 > ma_30, 'GOLDEN', 'DEATH') AS cross_type
FROM curated
WHERE ma_7 <> ma_30
QUALIFY cross_type <> lag(cross_type) OVER (PARTITION BY ticker ORDER BY timestamp) AND year = 2026
