"""Data quality reports on source data issues and how the load handled them."""
