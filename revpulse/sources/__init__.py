"""Readers for the CRM mirror and its raw exports."""

from revpulse.sources.crm import CRM_SCHEMAS, Crm, load_crm

__all__ = ["CRM_SCHEMAS", "Crm", "load_crm"]
