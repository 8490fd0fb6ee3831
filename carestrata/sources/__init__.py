"""Data sources and sinks: FHIR servers, page files and Parquet tables."""
