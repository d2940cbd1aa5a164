SELECT seq, station_id, make_timestamp(us - gap) AS started_at, created_at AS ended_at, gap / 1e6 AS outage_s,
       if(register_wh >= earlier_wh, (register_wh - earlier_wh) / 1000, NULL) AS metered_kwh,
       unguarded / 3.6e12 AS held_kwh
FROM intervals WHERE gap >= 5000000
