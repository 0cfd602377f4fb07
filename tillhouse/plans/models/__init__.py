"""Warehouse models: staging tables, customer history, dimensions, facts and marts."""
