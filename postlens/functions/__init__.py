"""Row-local Column expressions: text cleaning, extraction, scoring and labels."""
