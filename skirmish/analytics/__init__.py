"""Analytics on historical game data. Input DataFrames follow the schemas in `skirmish.schemas`."""
