"""Column functions: strict parsers, title normalization, scores and document builders."""
