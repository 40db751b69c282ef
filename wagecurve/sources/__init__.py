"""Data sources and sinks: CSV files, Parquet inputs and warehouse tables."""
