"""Jobs that tune, train, evaluate and analyze the revenue model."""
