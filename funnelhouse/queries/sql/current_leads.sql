SELECT * EXCLUDE (load_seq, created_day, closed_day, version_day, budget) FROM latest
