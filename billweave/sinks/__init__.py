"""Writers for CSV extracts and for tables that persist between job runs."""
