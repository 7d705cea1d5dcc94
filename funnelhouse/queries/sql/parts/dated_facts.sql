-- The version log with the local dates of its times.
SELECT *,
       timezone('Asia/Yekaterinburg', created_at)::DATE AS created_day,
       timezone('Asia/Yekaterinburg', closed_at)::DATE AS closed_day,
       timezone('Asia/Yekaterinburg', version)::DATE AS version_day,
       CASE WHEN price > 0 THEN price ELSE 0 END AS budget
FROM lead_facts
