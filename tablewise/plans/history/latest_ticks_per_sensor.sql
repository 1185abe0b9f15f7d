-- The newest five decided ticks of each instigator, with ties.
SELECT id, instigator, CAST(rank() OVER (PARTITION BY instigator ORDER BY ts DESC) AS INT) AS place, status, ts
FROM job_ticks
WHERE status IN ('SUCCESS', 'FAILURE')
QUALIFY place <= 5
