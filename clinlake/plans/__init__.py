"""Jobs over a table folder: extraction, fact tables, ingest, reports, publishing."""
