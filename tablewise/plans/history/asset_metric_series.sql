-- Every point of an asset beside every label that one of its points has a number for.
-- uses: live_events, asset_partitions, event_bodies
WITH events AS (
    SELECT * FROM live_events WHERE event_type IN ('ASSET_MATERIALIZATION', 'ASSET_OBSERVATION')
),
points AS (
    SELECT asset_key, row_number() OVER (PARTITION BY asset_key ORDER BY ts, id) - 1 AS point_no, p.partition_key, id
    FROM asset_partitions p JOIN events USING (asset_key)
    WHERE shape = 'unpartitioned'
    UNION ALL
    SELECT asset_key, ordinal, partition_key, id
    FROM asset_partitions LEFT JOIN events USING (asset_key, partition_key)
    WHERE shape <> 'unpartitioned'
    QUALIFY row_number() OVER (PARTITION BY asset_key, ordinal ORDER BY event_type, ts DESC, id DESC) = 1
),
members AS (
    SELECT id, generate_subscripts(json_keys(metadata), 1) AS position, unnest(json_keys(metadata)) AS label,
        unnest(json_extract(metadata, '$.*')) AS member
    FROM (SELECT id, document -> 'metadata' AS metadata FROM event_bodies)
    WHERE json_type(metadata) = 'OBJECT'
),
metrics AS (
    SELECT id, label, try_cast(member AS DOUBLE) AS metric_value
    FROM members
    QUALIFY position = max(position) OVER (PARTITION BY id, label)
        AND json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
labels AS (
    SELECT asset_key, label, min(metric_value) AS min_value, max(metric_value) AS max_value
    FROM points JOIN metrics USING (id)
    GROUP BY ALL
)
SELECT asset_key, label, point_no, partition_key, id AS event_id, metric_value, min_value, max_value
FROM points JOIN labels USING (asset_key) LEFT JOIN metrics USING (id, label)
