WITH converted AS (
    SELECT record_id, list_transform([created_at, updated_at, closed_at], lambda seconds: CASE
               WHEN seconds IS NULL THEN ''
               WHEN seconds BETWEEN -62135596800 AND 253402300799
                   THEN strftime(make_timestamp(seconds * 1000000), '%Y-%m-%d %H:%M:%S')
           END) AS texts
    FROM raw_leads
)
SELECT record_id, coalesce(texts[1], '') AS created_dt, coalesce(texts[2], '') AS updated_dt,
       coalesce(texts[3], '') AS closed_dt, (3 - list_count(texts))::INT AS rejected_cnt
FROM converted
