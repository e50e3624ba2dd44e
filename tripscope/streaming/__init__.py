"""Structured Streaming jobs that keep reports current as tables grow:
hourly pickups, zone flow, the GPS quarantine and drivers' idle gaps."""
