"""Metric operators: pure DataFrame transformations over CRM sources and a day range."""
