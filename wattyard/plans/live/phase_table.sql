SELECT station_id, 'L' || n AS phase, if(typ['v' || n] IS NULL, 0, num['v' || n]) AS voltage,
       if(typ['i' || n] IS NULL, 0, num['i' || n]) AS current
FROM (
    SELECT *, unnest([1, 2, 3]) AS n
    FROM (SELECT DISTINCT ON (station_id) * FROM history WHERE kind = 'edu' ORDER BY us DESC, seq DESC)
    WHERE typ IS NOT NULL
)
