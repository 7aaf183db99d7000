"""DataFrame operators: keys, dimensions, facts, grouping sets, checks, profiles, models."""
