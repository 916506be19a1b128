SELECT hour_ist, count(*) AS violations FROM violations WHERE hour_ist IS NOT NULL GROUP BY hour_ist
