SELECT * FROM closings
