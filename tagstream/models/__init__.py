"""Models trained on tag values and laboratory results."""
