WITH ids AS (
  SELECT DISTINCT dataset FROM dataset_catalog WHERE dataset IN (SELECT dataset FROM source_lines)
), runs AS (
  SELECT dataset, count(*) AS n_runs,
         arg_max(status, (started_at, run_id)) AS last_status,
         bool_or(status = 'succeeded') AS done
  FROM run_log GROUP BY dataset
)
SELECT ids.dataset, CAST(coalesce(n_runs, 0) AS BIGINT) AS n_attempts, last_status
FROM ids LEFT JOIN runs USING (dataset)
WHERE NOT coalesce(done, false)
