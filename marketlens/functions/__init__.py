"""Column expressions: money, dates, text, zodiac and hashing helpers."""
