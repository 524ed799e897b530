"""Models that predict values missing from the imported data, each evaluated on a holdout set."""
