"""Outputs: atomically versioned Parquet warehouses, the relational load,
and the shared work folder for intermediate results."""
