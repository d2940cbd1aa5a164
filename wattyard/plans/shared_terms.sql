-- The terms that the definitions share. Timestamps are UTC; "us" is created_at in microseconds.
WITH decoded AS NOT MATERIALIZED (
    SELECT 'broker' AS origin, seq, station_id, epoch_us(created_at) AS us, topic,
           payload AS bytes, try(decode(payload)) AS payload
    FROM broker_messages
    WHERE topic = 'SMN' OR starts_with(topic, 'SMN/')
    UNION ALL
    SELECT 'history', seq, station_id, epoch_us(created_at), topic, encode(payload), payload
    FROM telemetry_history
),
-- DuckDB also takes NaN, Infinity and trailing commas, which standard JSON does not.
checked AS NOT MATERIALIZED (
    SELECT *, coalesce(
        json_valid(payload)
        AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'),
        false) AS readable
    FROM decoded
),
objects AS NOT MATERIALIZED (
    SELECT *, CASE WHEN readable AND regexp_matches(payload, '^\s*\{') THEN payload END AS object FROM checked
),
-- One row per top-level key, with its last value.
entries AS NOT MATERIALIZED (
    SELECT origin, seq, key, value, value ->> '$' AS txt,
           CASE json_type(value) WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS typ,
           CASE WHEN typ = 'boolean' THEN (txt = 'true')::DOUBLE
                WHEN regexp_full_match(txt, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(txt AS DOUBLE)) THEN try_cast(txt AS DOUBLE) END AS num
    FROM (
        SELECT origin, seq, unnest(json_keys(object)) AS key, unnest(json_extract(object, '$.*')) AS value,
               generate_subscripts(json_keys(object), 1) AS position
        FROM objects
    )
    QUALIFY position = max(position) OVER (PARTITION BY origin, seq, key)
),
parsed AS NOT MATERIALIZED (
    SELECT *, make_timestamp(us) AS created_at, make_timestamp(us)::DATE AS event_date,
           CASE WHEN topic = 'SMN/EDU' THEN 'edu' WHEN topic = 'SMN/HEARTBEAT' THEN 'heartbeat'
                WHEN contains(topic, 'SLOT') THEN 'slot' ELSE 'other' END AS kind,
           kind = 'slot' AND regexp_full_match(split_part(topic, '/', 3), '[0-9]{1,9}')
                         AND regexp_full_match(split_part(topic, '/', 5), '[0-9]{1,9}') AS addressed,
           CASE WHEN addressed THEN try_cast(split_part(topic, '/', 3) AS BIGINT) END AS dcu_id,
           CASE WHEN addressed THEN try_cast(split_part(topic, '/', 5) AS BIGINT) END AS slot_id,
           if(typ['p_total'] IS NULL, 0, num['p_total']) AS watts,
           if(typ['energy'] IS NULL, 0, num['energy']) AS meter_wh,
           CASE WHEN typ['uptime'] IS NULL THEN 0
                WHEN regexp_full_match(txt['uptime'], '-?\d+') THEN try_cast(txt['uptime'] AS BIGINT)
                ELSE try_cast(trunc(num['uptime']) AS BIGINT) END AS uptime,
           if(typ['system'] IS NULL, 'OFFLINE', txt['system']) AS system_status,
           coalesce(num['p_total'], num['active_load']) / 1000 AS load_kw,
           coalesce(num['energy'], num['hw_energy'], num['hw']) AS register_wh,
           coalesce(num['sw_calculated_energy'], num['sw_energy'], num['sw'], 0) AS software_kwh,
           coalesce(num['gen1_mask'] = 1 AND typ['gen1_mask'] != 'string'
                    OR num['gen2_mask'] = 1 AND typ['gen2_mask'] != 'string', false) AS on_generator,
           if(on_generator, 'GENERATOR ON', 'GRID UTILITY ACTIVE') AS power_source,
           txt['bms_id'] AS bms_id,
           coalesce(bms_id NOT IN ('', 'Unknown'), false) AS valid_pack,
           coalesce(contains(txt['status'], 'FAULT'), false) AS faulty,
           CASE WHEN faulty THEN 'fault' WHEN contains(txt['status'], 'CHARGING') THEN 'charging'
                ELSE 'standby' END AS state_by_status,
           if(num['bms_i'] > 0.5, 'charging', 'standby') AS state_by_current,
           CASE WHEN bytes IS NOT NULL AND payload IS NULL THEN 'bad_utf8'
                WHEN NOT readable THEN 'bad_json'
                WHEN kind IN ('edu', 'heartbeat') AND object IS NULL THEN 'not_object'
                WHEN kind = 'edu' AND watts IS NULL OR kind = 'heartbeat' AND uptime IS NULL THEN 'bad_number'
           END AS reason
    FROM objects LEFT JOIN (
        SELECT origin, seq, map_from_entries(list((key, num))) AS num, map_from_entries(list((key, txt))) AS txt,
               map_from_entries(list((key, typ))) AS typ
        FROM entries GROUP BY origin, seq
    ) USING (origin, seq)
),
packets AS (SELECT * FROM parsed WHERE origin = 'broker'),
accepted AS (SELECT * FROM packets WHERE reason IS NULL),
history AS (SELECT * FROM parsed WHERE origin = 'history'),
-- Accepted meter messages with the interval that ends at each, in time order. Energy is in microjoules.
intervals AS (
    SELECT *, us - lag(us) OVER w AS gap, coalesce(lag(watts) OVER w * gap, 0) AS unguarded,
           if(gap < 5000000, unguarded, 0) AS guarded,
           lag(register_wh) OVER w AS earlier_wh, lag(power_source) OVER w AS earlier_source
    FROM accepted WHERE kind = 'edu'
    WINDOW w AS (PARTITION BY station_id ORDER BY us, seq)
),
readings AS (
    SELECT seq, station_id, epoch_us(created_at) AS us, make_timestamp(us) AS created_at,
           make_timestamp(us)::DATE AS event_date, dcu_id, slot_id, bms_id,
           dcu_id IS NOT NULL AND slot_id IS NOT NULL AS addressed,
           coalesce(bms_id NOT IN ('', 'Unknown'), false) AS valid_pack,
           if(isfinite(soc), soc, NULL) AS soc, if(isfinite(soh), soh, NULL) AS soh,
           if(isfinite(bms_v), bms_v, NULL) AS bms_v, if(isfinite(bms_i), bms_i, NULL) AS bms_i,
           if(isfinite(instantaneous_slot_efficiency), instantaneous_slot_efficiency, NULL)
               AS instantaneous_slot_efficiency
    FROM slot_readings
),
distinct_readings AS (SELECT DISTINCT * FROM readings)
