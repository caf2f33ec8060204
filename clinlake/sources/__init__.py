"""Sources: landing files and listings, and the bronze ingest layer."""
