"""Readers for the billing tables and for raw responses in landing folders."""
