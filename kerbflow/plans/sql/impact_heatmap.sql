-- uses: scored
WITH cells AS (
    SELECT day_of_week,
        list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_of_week)
            - 1 AS day_order,
        printf('h%02d', hour_ist) AS hour_name, cis
    FROM scored
    WHERE day_order IS NOT NULL AND hour_ist BETWEEN 0 AND 23
)
FROM cells PIVOT (avg(cis) FOR hour_name IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
))
