"""Writers for results: tab-separated text, JSON part files, CSV reports, tables."""
