-- uses: rank_junction_priorities
WITH zones AS (
    FROM junction_profiles JOIN rank_junction_priorities USING (junction_name)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY police_station ORDER BY priority_rank) <= 15
)
SELECT police_station, a.junction_name AS from_junction, b.junction_name AS to_junction,
    2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)) AS distance_km
FROM zones a JOIN zones b USING (police_station)
WHERE a.junction_name <> b.junction_name
