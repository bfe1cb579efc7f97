"""Video game sales: clean the raw CSV file into one row per release and build reports."""
