-- Network/disk alert report: pairs on exact (server_id, event time), windows of
-- 30 s every 10 s anchored to the earliest pair's second mod 10, peak inbound
-- network and disk I/O, label, ranks 3..722 per server, half-up rounding on the
-- shortest decimal form.
WITH n AS (
    SELECT server_id, net_in AS v,
           CASE WHEN regexp_full_match(ts, '[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST('2026-03-09 ' || ts AS TIMESTAMP)
                WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(ts AS TIMESTAMP) END AS t
    FROM net_landed
), d AS (
    SELECT server_id, disk_io AS v,
           CASE WHEN regexp_full_match(ts, '[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST('2026-03-09 ' || ts AS TIMESTAMP)
                WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(ts AS TIMESTAMP) END AS t
    FROM disk_landed
), p AS (
    SELECT n.server_id, CAST(floor(epoch_us(n.t) / 1000000) AS BIGINT) AS sec, n.v AS net, d.v AS disk
    FROM n JOIN d ON n.server_id = d.server_id AND n.t = d.t
), o AS (
    SELECT ((min(sec) % 10) + 10) % 10 AS off FROM p
), w AS (
    SELECT p.server_id, ((p.sec - o.off) // 10 - k.k) * 10 + o.off AS ws, p.net, p.disk
    FROM p, o, (VALUES (0), (1), (2)) k(k)
), a AS (
    SELECT server_id, ws, max(net) AS max_net_in, max(disk) AS max_disk_io FROM w GROUP BY server_id, ws
), r AS (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY ws) AS rn,
           CASE WHEN max_net_in > 4149.79 AND max_disk_io > 1925.47 THEN 'Network flood + Disk thrash suspected'
                WHEN max_net_in > 4149.79 AND max_disk_io <= 1925.47 THEN 'Possible DDoS'
                WHEN max_disk_io > 1925.47 AND max_net_in <= 4149.79 THEN 'Disk thrash suspected'
                ELSE '' END AS alert
    FROM a
)
SELECT server_id,
       strftime(make_timestamp(ws * 1000000), '%H:%M:%S') AS window_start,
       strftime(make_timestamp((ws + 30) * 1000000), '%H:%M:%S') AS window_end,
       CASE WHEN isnan(max_net_in) OR isinf(max_net_in) THEN max_net_in
            ELSE round(max_net_in::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS max_net_in,
       CASE WHEN isnan(max_disk_io) OR isinf(max_disk_io) THEN max_disk_io
            ELSE round(max_disk_io::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS max_disk_io,
       alert
FROM r
WHERE rn BETWEEN 3 AND 722
