"""Billweave: load, export and reconcile a cloud reseller's billing records with Spark."""

__version__ = "0.1.0"
