"""Models trained on verdicts and daily profiles."""
