"""Jobs that write data. Each validates its input first and returns results per tenant or file."""
