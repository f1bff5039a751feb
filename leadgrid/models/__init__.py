"""Models trained on places and their load history."""
