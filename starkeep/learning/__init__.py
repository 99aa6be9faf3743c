"""Baseline models trained on the fact table and used to validate new trips."""
