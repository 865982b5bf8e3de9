"""Declarative definitions of rules, templates and job settings."""
