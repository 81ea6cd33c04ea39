"""Operators for preparing text, chat and embedding tables for model training."""
