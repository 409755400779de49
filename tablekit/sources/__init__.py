"""Reading tables: Parquet folders, catalog names, and the trip and catalog-listing feeds."""
