"""DataFrame operators: column profiles, screening and collapse, rates and pivots, key lookups and ranks."""
