"""Column expressions: text, timestamps, vectors, the hashing encoder, reports."""
