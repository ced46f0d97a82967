SELECT CAST(NULL AS BIGINT) AS store_id, CAST(NULL AS INTEGER) AS sale_date_key,
       CAST(NULL AS VARCHAR) AS measure, CAST(NULL AS VARCHAR) AS published,
       CAST(NULL AS VARCHAR) AS recomputed
WHERE false
