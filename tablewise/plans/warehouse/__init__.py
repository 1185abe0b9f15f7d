"""Warehouse pipelines in which each model is built from materialized upstream models."""
