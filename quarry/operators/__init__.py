"""Reusable multi-step DataFrame operators."""
