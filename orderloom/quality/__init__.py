"""Profiles, validation rules and audits of the raw data."""
