"""Reporting layer definitions: line items, the four daily marts and the additive item facts."""
