"""Jobs that apply the detector to stored tables."""
