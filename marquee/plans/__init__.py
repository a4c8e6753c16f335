"""The catalogue queries, each a DataFrame plan with an entry point over a folder of tables."""
