"""Reading tables with their declared schemas."""
