"""DataFrame-to-DataFrame operators: current records, numbering, upserts, search, answers."""
