"""Tools for choosing a template's bands and measuring the resulting information loss."""
