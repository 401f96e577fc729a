"""Jobs that score readings against baselines other than the full history."""
