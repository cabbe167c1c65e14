"""Logical plans: staging, silver, gold, reports, audits, coverage, jobs and models."""
