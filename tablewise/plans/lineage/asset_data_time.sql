-- The data time of every non-source asset.
-- uses: data_times
SELECT asset_key, data_time FROM data_times JOIN asset_nodes USING (asset_key) WHERE NOT is_source
