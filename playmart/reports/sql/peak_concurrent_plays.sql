WITH plays AS MATERIALIZED (
    SELECT ts, ts + 1000 * ceil(length)::BIGINT AS ends
    FROM ($timed_events)
    WHERE page = 'NextSong' AND length > 0 AND length <= 86400
), moments AS (
    SELECT epoch_ms(m.ts) AS moment, m.n, count(*) AS running
    FROM (SELECT ts, count(*) AS n FROM plays GROUP BY ts) m JOIN plays p ON p.ts <= m.ts AND m.ts < p.ends
    GROUP BY m.ts, m.n
)
SELECT date_trunc('hour', moment) AS hour_start, sum(n)::BIGINT AS starts, max(running) AS peak,
       first(moment ORDER BY running DESC, moment) AS peak_at
FROM moments
GROUP BY hour_start
