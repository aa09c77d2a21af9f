"""Jobs: chart datasets, the daily sales pipeline and table maintenance."""
