SELECT c.dataset, '/data/' || c.dataset || '.tsv.gz' AS path,
       c.dataset IN (SELECT dataset FROM source_lines) AS has_file,
       CAST(count(*) AS BIGINT) AS n_listings
FROM dataset_catalog c GROUP BY c.dataset
