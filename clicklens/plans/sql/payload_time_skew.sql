-- uses: clicks
SELECT url, make_timestamptz((epoch_us(event_time) // 3600000000) * 3600000000) AS hour, count(*) AS records,
       count(*) FILTER (skew < -20) AS behind, count(*) FILTER (skew > 20) AS ahead
FROM (SELECT url, event_time, "time"::HUGEINT - epoch_us(event_time) // 1000000 AS skew FROM clicks)
WHERE abs(skew) > 20
GROUP BY ALL
