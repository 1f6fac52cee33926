"""Training-corpus operators: archives, secrets, sharding, near duplicates, scoring, packing."""
