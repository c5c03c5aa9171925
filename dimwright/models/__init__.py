"""Models trained on the change log and dimension history."""
