"""Column expressions shared by the jobs: parsing, ratings, tokens, addresses."""
