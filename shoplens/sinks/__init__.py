"""Writers: declared tables, partition-replacing commits, incremental loads and CSV export."""
