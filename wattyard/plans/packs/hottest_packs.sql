SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY peak_temp DESC, bms_id)::INTEGER AS heat_rank
FROM (
    SELECT DISTINCT ON (event_date, bms_id) event_date, bms_id, num['bms_temp'] AS peak_temp, station_id,
           created_at AS peak_at
    FROM history WHERE addressed AND valid_pack AND peak_temp IS NOT NULL ORDER BY peak_temp DESC, us, seq
)
QUALIFY heat_rank <= 10
