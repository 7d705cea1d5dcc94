SELECT * FROM ranked_sources
