SELECT
    timezone('UTC', upload_ts)::DATE AS dt,
    count(*) AS row_count,
    count(DISTINCT id) AS id_count,
    min(upload_ts) AS first_load,
    max(upload_ts) AS last_load,
    ceil(count(*) / 1000000)::BIGINT AS file_count
FROM activity_detail_bronze
GROUP BY dt
