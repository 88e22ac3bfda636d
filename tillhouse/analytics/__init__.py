"""The sales fact table, data marts and dashboard reports."""
