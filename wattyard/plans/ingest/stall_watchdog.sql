WITH busy AS (
    SELECT station_id, floor(us / 30000000)::BIGINT AS period, count(*) AS packets
    FROM decoded WHERE origin = 'broker' GROUP BY ALL
),
stretches AS (
    SELECT station_id, period AS opens, period + 1 AS closes, packets FROM busy
    UNION ALL
    SELECT station_id, period + 1,
           coalesce(lead(period) OVER (PARTITION BY station_id ORDER BY period), max(period) OVER () + 1), 0
    FROM busy
)
SELECT station_id, make_timestamp(opens * 30000000) AS period_start, make_timestamp(closes * 30000000) AS period_end,
       closes - opens AS periods, packets, packets = 0 AS stalled
FROM stretches WHERE closes > opens
