"""Models trained on the stored tables. Each can be saved, loaded and evaluated against a baseline."""
