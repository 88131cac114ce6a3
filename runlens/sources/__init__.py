"""Readers for lifecycle events, event logs, driver logs, landing files and archives."""
