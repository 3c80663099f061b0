"""Column expressions: text analysis, normalisation, JSON codec and reply formatting."""
