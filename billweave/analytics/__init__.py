"""Read-only reports and audits, implemented as DataFrame transformations."""
