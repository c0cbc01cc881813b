WITH history AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at, snapshot_id) AS number,
           number = count(*) OVER (PARTITION BY table_name) AS is_last,
           is_last OR committed_at >= TIMESTAMP '2024-03-05' AS retained
    FROM lake_snapshots
), changes AS (
    SELECT table_name, number, file_id, bool_or(change_type = 'added') AS added,
           lead(number, 1, 1e18::BIGINT) OVER (PARTITION BY table_name, file_id ORDER BY number) AS next_change
    FROM lake_file_changes JOIN history USING (snapshot_id) GROUP BY table_name, number, file_id
), uses AS (
    SELECT file_id, count(*) FILTER (retained) AS retained_count, bool_or(is_last) AS is_current
    FROM changes JOIN history
      ON history.table_name = changes.table_name AND history.number >= changes.number AND history.number < next_change
    WHERE added GROUP BY file_id
)
SELECT lake_files.*, coalesce(retained_count, 0) AS retained_snapshots,
       CASE WHEN is_current THEN 'current' WHEN retained_count > 0 THEN 'history' WHEN retained_count = 0 THEN 'expired'
            WHEN modified_at < TIMESTAMP '2024-03-07' THEN 'orphan' ELSE 'recent' END AS status,
       status IN ('expired', 'orphan') AS to_remove
FROM lake_files LEFT JOIN uses USING (file_id)
