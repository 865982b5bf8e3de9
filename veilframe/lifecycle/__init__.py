"""Maintenance jobs for stored releases. Each is safe to rerun after an interruption."""
