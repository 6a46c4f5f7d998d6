"""Writers for stored tables and outbound extracts."""
