"""Reports and analyses over the five stored tables."""
