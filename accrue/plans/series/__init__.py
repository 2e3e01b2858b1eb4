"""Jobs that clean and profile the TVV time series."""
