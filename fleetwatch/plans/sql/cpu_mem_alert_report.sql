-- CPU/memory alert report: pairs on exact (server_id, event time), windows of
-- 30 s every 10 s anchored to the earliest pair's second mod 10, mean CPU and
-- memory (32-bit floats), label, ranks 3..722 per server, half-up rounding on
-- the exact binary value.
WITH c AS (
    SELECT server_id, CAST(cpu_pct AS FLOAT)::DOUBLE AS v,
           CASE WHEN regexp_full_match(ts, '[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST('2026-03-09 ' || ts AS TIMESTAMP)
                WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(ts AS TIMESTAMP) END AS t
    FROM cpu_landed
), m AS (
    SELECT server_id, CAST(mem_pct AS FLOAT)::DOUBLE AS v,
           CASE WHEN regexp_full_match(ts, '[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST('2026-03-09 ' || ts AS TIMESTAMP)
                WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(ts AS TIMESTAMP) END AS t
    FROM mem_landed
), p AS (
    SELECT c.server_id, CAST(floor(epoch_us(c.t) / 1000000) AS BIGINT) AS sec, c.v AS cpu, m.v AS mem
    FROM c JOIN m ON c.server_id = m.server_id AND c.t = m.t
), o AS (
    SELECT ((min(sec) % 10) + 10) % 10 AS off FROM p
), w AS (
    SELECT p.server_id, ((p.sec - o.off) // 10 - k.k) * 10 + o.off AS ws, p.cpu, p.mem
    FROM p, o, (VALUES (0), (1), (2)) k(k)
), a AS (
    SELECT server_id, ws, avg(cpu) AS avg_cpu, avg(mem) AS avg_mem FROM w GROUP BY server_id, ws
), r AS (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY ws) AS rn,
           CASE WHEN avg_cpu > 83.45 AND avg_mem > 78.92 THEN 'High CPU + Memory stress'
                WHEN avg_cpu > 83.45 AND avg_mem <= 78.92 THEN 'CPU spike suspected'
                WHEN avg_mem > 78.92 AND avg_cpu <= 83.45 THEN 'Memory saturation suspected'
                ELSE '' END AS alert
    FROM a
)
SELECT server_id,
       strftime(make_timestamp(ws * 1000000), '%H:%M:%S') AS window_start,
       strftime(make_timestamp((ws + 30) * 1000000), '%H:%M:%S') AS window_end,
       CASE WHEN isnan(avg_cpu) OR isinf(avg_cpu) THEN avg_cpu
            WHEN avg_cpu * 8 = floor(avg_cpu * 8) THEN round(avg_cpu::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
            ELSE printf('%.2f', avg_cpu)::DOUBLE END AS avg_cpu,
       CASE WHEN isnan(avg_mem) OR isinf(avg_mem) THEN avg_mem
            WHEN avg_mem * 8 = floor(avg_mem * 8) THEN round(avg_mem::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
            ELSE printf('%.2f', avg_mem)::DOUBLE END AS avg_mem,
       alert
FROM r
WHERE rn BETWEEN 3 AND 722
