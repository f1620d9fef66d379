"""Streaming jobs that update results as billing entries and revisions land in an inbox folder."""
