-- Each tenant's closing text for each report day.
SELECT client_id, day, won_text, lost_text, concat_ws(chr(10),
           'Итого по всем воронкам:',
           'Обращения: ' || inbound_cnt,
           '✅ Успешно: ' || won_cnt || ' сделок, выручка ' || won_text,
           '❌ Отказы: ' || lost_cnt || ' сделок',
           '💸 Потенциально недополучено: ' || missed) AS closing
FROM spelled_figures
WHERE pipeline_id IS NULL
