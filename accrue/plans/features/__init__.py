"""Jobs that build and analyze features for the revenue model."""
