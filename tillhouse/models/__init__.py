"""Predictive models built on warehouse data. Each model is trained only on data from before its cutoff."""
