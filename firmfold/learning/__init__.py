"""Models trained on historical reviews, answers and labelled records."""
