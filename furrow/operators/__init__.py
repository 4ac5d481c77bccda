"""DataFrame-to-DataFrame operators: cleaning, slices, profiles, series, ids and merges."""
