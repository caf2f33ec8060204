"""DataFrame operators: parsing, path reading, extraction, upserts, linkage."""
