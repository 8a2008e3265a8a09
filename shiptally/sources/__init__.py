"""Readers: named Parquet tables, register CSV files and invoice workbooks."""
