"""Reading raw exports, catalog tables partitioned by run date, CSV files, the shared
scratch folder and the warehouse sink."""
