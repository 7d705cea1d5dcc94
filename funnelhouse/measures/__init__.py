"""Read-only analyses of leads, their history and the loads that brought them."""
