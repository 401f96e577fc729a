"""Jobs that summarise outliers and reshape series."""
