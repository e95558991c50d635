"""Writers of the exported artifacts, and readers that bring them back."""
