-- The figures with their amounts as the report words them.
SELECT f.*, won.spelled AS won_text, lost.spelled AS lost_text,
       CASE WHEN f.lost_sum > 0 THEN '~' || lost.spelled
            ELSE 'неизвестно (бюджет не указан)' || if(f.lost_budget_unknown_cnt > 0,
                 chr(10) || '• Сделок без бюджета: ' || f.lost_budget_unknown_cnt, '') END AS missed
FROM figures f
JOIN money won ON won.amount = f.won_sum
JOIN money lost ON lost.amount = f.lost_sum
