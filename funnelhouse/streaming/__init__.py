"""Streaming jobs that keep tables up to date as data arrives.

None of the jobs uses an event-time watermark, because it would be shared by all tenants and would
silently drop the historical leads of a tenant onboarded later. Results are independent of arrival
order, batch boundaries and restarts.
"""
