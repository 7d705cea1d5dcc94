SELECT * FROM ranked_reasons
