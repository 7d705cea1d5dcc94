SELECT * FROM applied_state
