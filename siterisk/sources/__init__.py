"""Readers: Parquet feed tables, the workbook listing, workbooks and ZIP archives."""
