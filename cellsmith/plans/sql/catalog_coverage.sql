WITH cat AS (SELECT dataset, count(*) AS n FROM dataset_catalog GROUP BY dataset),
lin AS (SELECT dataset, count(*) AS n FROM source_lines GROUP BY dataset),
ex AS (
  SELECT split_part(file_name, '.', 1) AS dataset, count(DISTINCT file_name) AS n
  FROM column_extracts WHERE contains(file_name, '.') GROUP BY 1
),
runs AS (
  SELECT dataset, count(*) AS n, arg_max(status, (started_at, run_id)) AS last_status,
         bool_or(status = 'succeeded') AS done
  FROM run_log GROUP BY dataset
),
ids AS (
  SELECT dataset FROM cat UNION SELECT dataset FROM lin UNION SELECT dataset FROM ex
  UNION SELECT dataset FROM runs
)
SELECT ids.dataset, CAST(coalesce(cat.n, 0) AS BIGINT) AS n_listings,
       CAST(coalesce(lin.n, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(ex.n, 0) AS BIGINT) AS n_extract_files,
       CAST(coalesce(runs.n, 0) AS BIGINT) AS n_runs, runs.last_status,
       coalesce(runs.done, false) AS done
FROM ids LEFT JOIN cat USING (dataset) LEFT JOIN lin USING (dataset)
LEFT JOIN ex USING (dataset) LEFT JOIN runs USING (dataset)
