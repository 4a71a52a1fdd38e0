"""DataFrame to DataFrame steps: lookups, cleaning, exact ranking and tiling, sampling,
summaries, roll-ups, approximate statistics and data-quality views."""
