"""Models that estimate values unknown to the CRM: outcomes, budgets, sources and demand."""
