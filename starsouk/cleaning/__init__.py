"""Cleaning rules for orders, customers, products and city names."""
