"""Schedulable jobs: setup, refresh, backfill, and the end-to-end pipeline from CSV to marts."""
