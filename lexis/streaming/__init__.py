"""Structured Streaming jobs: keeping the corpus index and the term store current
as input arrives, answering search requests once each, and counting request
words per day with late rows."""
