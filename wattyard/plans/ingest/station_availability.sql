WITH spans AS (
    SELECT station_id, event_date, us, coalesce(system_status, 'OFFLINE') AS status,
           least(lead(us) OVER (PARTITION BY station_id ORDER BY us, seq), us + 30000000) AS end_us
    FROM history WHERE kind = 'heartbeat'
),
parts AS (
    SELECT station_id, day, status, greatest(us, epoch_us(day)) AS since, least(end_us, epoch_us(day + 1)) AS until,
           since IS DISTINCT FROM lag(until) OVER (PARTITION BY station_id, day, status ORDER BY since) AS begins
    FROM (SELECT *, unnest([event_date, event_date + 1]) AS day FROM spans) WHERE since < until
),
stretches AS (
    SELECT station_id, day, status, sum(until - since) AS micros
    FROM (SELECT *, count_if(begins) OVER (PARTITION BY station_id, day, status ORDER BY since) AS stretch FROM parts)
    GROUP BY station_id, day, status, stretch
)
SELECT station_id, day AS event_date, status AS system_status, sum(micros) / 1e6 AS status_s,
       max(micros) / 1e6 AS longest_s, sum(micros) / sum(sum(micros)) OVER (PARTITION BY station_id, day) AS time_share
FROM stretches GROUP BY station_id, day, status
