"""Writers: Parquet landing folders, JDBC tables, XML batches and request delivery."""
