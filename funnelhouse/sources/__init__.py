"""Readers for landed CRM data, and the tables and files that jobs write."""
