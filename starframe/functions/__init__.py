"""Column expressions: cleaning rules, derived fields and message codecs."""
