-- Each listed funnel's text for each report day.
SELECT client_id, pipeline_id, day, position, concat_ws(chr(10),
           '📌 ' || title, '',
           'Обращения:', coalesce(s.lines, '• нет данных'),
           'Итого: ' || inbound_cnt || ' обращений', '',
           'Продажи (CRM):', '✅ Успешно — ' || won_cnt || ' сделок', '💰 Выручка — ' || won_text, '',
           '❌ Нереализовано:', '• ' || lost_cnt || ' сделок',
           '💸 Потенциально недополучено — ' || missed, '',
           'Причины отказов:', coalesce(r.lines, '— нет данных')) AS section
FROM spelled_figures
JOIN report_funnels USING (client_id, pipeline_id)
LEFT JOIN (
    SELECT client_id, pipeline_id, day,
           string_agg('• ' || source || ' — ' || cnt, chr(10) ORDER BY rank) AS lines
    FROM ranked_sources GROUP BY ALL
) s USING (client_id, pipeline_id, day)
LEFT JOIN (
    SELECT client_id, pipeline_id, day, string_agg(
               '— ' || reason || ' — ' || cnt || if(sum_price > 0, ' (≈ ' || spelled || ')', ''),
               chr(10) ORDER BY rank) AS lines
    FROM ranked_reasons JOIN money ON amount = sum_price GROUP BY ALL
) r USING (client_id, pipeline_id, day)
