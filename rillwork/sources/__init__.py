"""Data sources: Parquet tables, text files, sockets and Kafka topics."""
