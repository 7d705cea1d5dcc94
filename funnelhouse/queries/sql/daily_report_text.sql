SELECT client_id, day,
       '📊 Отчёт за ' || strftime(day, '%d.%m') || repeat(chr(10), 2)
           || string_agg(section || repeat(chr(10), 3), '' ORDER BY position, pipeline_id)
           || closing AS report
FROM sections JOIN closings USING (client_id, day)
GROUP BY client_id, day, closing
