"""Column functions: text rules, email matching, HTML tokenizing helpers."""
