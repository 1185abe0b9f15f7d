-- The newest three production runs of the data and platform teams, per job and per team.
-- uses: current_run_tags
SELECT bucket_by, bucket, CAST(row_number() OVER (PARTITION BY bucket_by, bucket ORDER BY id DESC) AS INT) AS place,
    run_id, status
FROM (
    SELECT r.*, unnest(['job', 'team']) AS bucket_by, unnest([r.job_name, team.tag_value]) AS bucket
    FROM runs r
    JOIN current_run_tags team USING (run_id)
    JOIN current_run_tags env USING (run_id)
    WHERE team.tag_key = 'team' AND team.tag_value IN ('data', 'platform') AND env.tag_key = 'env'
        AND env.tag_value = 'prod'
)
QUALIFY place <= 3
