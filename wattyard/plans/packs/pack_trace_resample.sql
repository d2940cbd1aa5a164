WITH points AS (
    SELECT DISTINCT ON (station_id, bms_id, us) * FROM readings
    WHERE valid_pack AND soc IS NOT NULL AND bms_v IS NOT NULL AND bms_i IS NOT NULL ORDER BY seq DESC
),
candidates AS (
    SELECT *, date_trunc('minute', created_at) + to_minutes(unnest(range(11))) AS grid_at
    FROM (SELECT *, lead(points) OVER (PARTITION BY station_id, bms_id ORDER BY us) AS later FROM points)
),
weighted AS (
    SELECT *, (epoch_us(grid_at) - us) / (later.us - us) AS weight FROM candidates
    WHERE grid_at = created_at OR (grid_at > created_at AND grid_at < later.created_at AND later.us - us <= 600000000)
)
SELECT station_id, bms_id, grid_at, soc + coalesce((later.soc - soc) * weight, 0) AS soc,
       bms_v + coalesce((later.bms_v - bms_v) * weight, 0) AS bms_v,
       bms_i + coalesce((later.bms_i - bms_i) * weight, 0) AS bms_i
FROM weighted
