"""Billing, customer, supplier and demand analytics over the data lake."""
