"""Reading sources and writing targets: catalog tables, Parquet, CSV."""
