"""Jobs that find missing, incorrect, late and out-of-limit readings."""
