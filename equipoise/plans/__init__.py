"""Query plan patterns that keep task sizes bounded under heavy key skew."""
