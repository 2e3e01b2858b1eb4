"""Jobs that forecast TVV and evaluate forecast accuracy."""
